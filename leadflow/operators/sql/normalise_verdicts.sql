-- Stored verdict, credits and deletion flag of every verifier answer.
WITH a AS (
  SELECT email, lead_id, max(coalesce(verification_attempts, 0)) AS n FROM lead_state GROUP BY 1, 2
), v AS (
  SELECT r.*, regexp_replace(r.verification_status, '^[ \t]+|[ \t]+$', '', 'g') AS s, coalesce(a.n, 0) AS n
  FROM verification_results r LEFT JOIN a ON a.email = r.email AND a.lead_id = r.lead_id
), w AS (
  SELECT email, lead_id, ts,
         CASE WHEN s = 'verified' THEN 'valid'
              WHEN s IS NULL OR s = '' THEN CASE WHEN n >= 2 THEN 'no_result' ELSE 'pending' END
              ELSE s END AS verdict,
         coalesce(credits_used, 0.25) AS credits
  FROM v
)
SELECT email, lead_id, ts, verdict, credits, verdict = 'invalid' AS delete FROM w
