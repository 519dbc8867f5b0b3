-- One retry request per lead whose current verdict is still pending ten minutes after its last answer.
WITH current AS (
WITH d AS (SELECT DISTINCT * FROM verification_results), a AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, lead_id,
         CASE WHEN lower(regexp_replace(verification_status, '^[ \t]+|[ \t]+$', '', 'g')) = 'verified' THEN 'valid'
              WHEN coalesce(lower(regexp_replace(verification_status, '^[ \t]+|[ \t]+$', '', 'g')), '') = '' THEN 'pending'
              ELSE lower(regexp_replace(verification_status, '^[ \t]+|[ \t]+$', '', 'g')) END AS verdict,
         catch_all, coalesce(credits_used, 0.25) AS credits, ts AS checked_at
  FROM d
), n AS (
  SELECT *, count(*) OVER (PARTITION BY email, lead_id) AS answers FROM a
)
SELECT email, lead_id, verdict, catch_all, credits, checked_at, answers,
       verdict = 'pending' AND checked_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 10 MINUTE AS retry
FROM n
QUALIFY row_number() OVER (PARTITION BY email, lead_id
                           ORDER BY checked_at DESC, verdict = 'pending', credits DESC) = 1
)
SELECT email, lead_id, checked_at AS pending_since FROM current WHERE retry
