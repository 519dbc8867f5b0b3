-- Keys whose stored verdict differs from the verifier's latest answer, exact and NULL-safe.
WITH stored AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, lead_id, verification_status AS stored
  FROM lead_state
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')), lead_id
                             ORDER BY verified_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
), latest AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, lead_id, verification_status AS latest
  FROM verification_results
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')), lead_id
                             ORDER BY ts DESC NULLS LAST, credits_used DESC NULLS LAST) = 1
)
SELECT s.email, s.lead_id, s.stored, l.latest
FROM stored s JOIN latest l ON s.email = l.email AND s.lead_id IS NOT DISTINCT FROM l.lead_id
WHERE s.stored IS DISTINCT FROM l.latest
