-- Leads marked as replied that only automatic replies came from.
WITH e AS (
  SELECT * REPLACE (lower(trim(email, ' ' || chr(9))) AS email) FROM (
    SELECT * FROM lead_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts, event_type, email NULLS LAST, campaign_id NULLS LAST, new_status NULLS LAST) = 1)
), s AS (
  SELECT lower(trim(email, ' ' || chr(9))) AS email, campaign_id FROM lead_state WHERE campaign_id IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) = count(*) FILTER (status = 'replied')
), stays AS (
  SELECT email FROM e WHERE event_type IN ('reply_received', 'lead_unsubscribed') OR lower(trim(new_status, ' ' || chr(9))) = 'unsubscribed'
  UNION ALL SELECT lower(trim(email, ' ' || chr(9))) FROM suppressions WHERE is_active IS NOT false
  UNION ALL SELECT lower(trim(email, ' ' || chr(9))) FROM blocked_addresses
)
SELECT email, campaign_id, count(*) AS auto_replies, max(ts) AS last_auto_reply_at
FROM e JOIN s USING (email, campaign_id)
WHERE event_type = 'auto_reply_received' AND email <> '' AND email NOT IN (SELECT email FROM stays WHERE email IS NOT NULL)
GROUP BY email, campaign_id
