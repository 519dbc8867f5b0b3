-- Bounces and replies of all sends by the verdict known when each was sent.
WITH e AS (
  SELECT * REPLACE (lower(trim(email, ' ' || chr(9))) AS email) FROM (
    SELECT * FROM lead_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts, event_type, email NULLS LAST, campaign_id NULLS LAST, new_status NULLS LAST) = 1)
  WHERE email IS NOT NULL
), v AS (
  SELECT lower(trim(email, ' ' || chr(9))) AS email, ts, credits_used, lower(trim(verification_status, ' ' || chr(9))) AS raw,
         CASE raw WHEN 'verified' THEN 'valid' ELSE raw END AS verdict
  FROM verification_results WHERE raw NOT IN ('', 'pending')
), s AS (
  SELECT e.event_id, e.email, e.campaign_id, e.ts, coalesce(v.verdict, 'unverified') AS verdict
  FROM e LEFT JOIN v ON v.email = e.email AND v.ts <= e.ts WHERE e.event_type = 'email_sent'
  QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY v.ts DESC NULLS LAST, v.credits_used DESC NULLS LAST, v.verdict) = 1
), r AS (
  SELECT s.event_id, e.event_type
  FROM e JOIN s ON s.email = e.email AND s.campaign_id IS NOT DISTINCT FROM e.campaign_id AND s.ts <= e.ts
  WHERE e.event_type IN ('email_bounced', 'reply_received')
  QUALIFY row_number() OVER (PARTITION BY e.event_id ORDER BY s.ts DESC, s.event_id DESC) = 1
)
SELECT verdict, count(*) AS sends, count(*) FILTER (event_id IN (SELECT event_id FROM r WHERE event_type = 'email_bounced')) AS bounced,
       count(*) FILTER (event_id IN (SELECT event_id FROM r WHERE event_type = 'reply_received')) AS replied, bounced / sends AS bounce_rate
FROM s GROUP BY verdict
