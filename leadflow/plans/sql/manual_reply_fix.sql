-- Every state row of an address blocked for a manual reply becomes replied at the run time.
WITH a AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS e
  FROM blocked_addresses WHERE reason = 'manual_reply'
)
SELECT s.email, s.campaign_id,
       CASE WHEN a.e IS NOT NULL THEN 'replied' ELSE s.status END AS status,
       CASE WHEN a.e IS NOT NULL THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' ELSE s.updated_at END AS updated_at
FROM lead_state s LEFT JOIN a ON a.e = lower(regexp_replace(s.email, '^[ \t]+|[ \t]+$', '', 'g'))
