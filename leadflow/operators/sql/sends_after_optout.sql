-- Addresses mailed after the first time that they unsubscribed or were suppressed.
WITH e AS (
  SELECT * REPLACE (lower(trim(email, ' ' || chr(9))) AS email) FROM (
    SELECT * FROM lead_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts, event_type, email NULLS LAST, campaign_id NULLS LAST, new_status NULLS LAST) = 1)
), o AS (
  SELECT email, ts AS since, 'event' AS source FROM e WHERE event_type = 'lead_unsubscribed' OR lower(trim(new_status, ' ' || chr(9))) = 'unsubscribed'
  UNION ALL
  SELECT lower(trim(email, ' ' || chr(9))), added_date, 'suppression' FROM suppressions WHERE is_active IS NOT false AND added_date IS NOT NULL
), f AS (
  SELECT * FROM o WHERE email <> '' QUALIFY row_number() OVER (PARTITION BY email ORDER BY since, source) = 1
)
SELECT email, since AS opted_out_at, source, count(*) AS sends, count(DISTINCT campaign_id) AS campaigns, min(ts) AS first_sent_at, max(ts) AS last_sent_at
FROM e JOIN f USING (email) WHERE event_type = 'email_sent' AND ts > since GROUP BY email, since, f.source
