-- Newest status per (address, campaign) from status-bearing events, each event id once (first delivery).
WITH e AS (
  SELECT * FROM lead_events
  WHERE event_type IN ('campaign_completed', 'lead_unsubscribed', 'email_bounced', 'lead_status_changed')
    AND new_status IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at NULLS LAST, ts NULLS LAST, campaign_id NULLS FIRST,
             lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) NULLS FIRST,
             lower(regexp_replace(new_status, '^[ \t]+|[ \t]+$', '', 'g')) NULLS FIRST, event_type NULLS FIRST) = 1
), k AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, campaign_id,
         lower(regexp_replace(new_status, '^[ \t]+|[ \t]+$', '', 'g')) AS status, ts AS status_at, event_id
  FROM e
)
SELECT email, campaign_id, status, status_at, event_id FROM k
QUALIFY row_number() OVER (PARTITION BY email, campaign_id ORDER BY status_at DESC, event_id DESC) = 1
