-- The stale-check queue with the verifier's latest answer stored: verdict, credits, attempts and deletion flag.
WITH stale AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY verification_triggered_at, email NULLS FIRST, lead_id NULLS FIRST) AS rank, *
    FROM lead_state
    WHERE verification_status IN ('', 'pending') AND verification_triggered_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 10 MINUTE
      AND coalesce(verification_attempts, 0) < 2
  ) WHERE rank <= 100
), answers AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr, lead_id, ts, verification_status AS raw,
         catch_all, credits_used
  FROM verification_results
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')), lead_id
                             ORDER BY ts DESC, credits_used DESC NULLS LAST, verification_status NULLS LAST) = 1
), j AS (
  SELECT s.rank, s.email, s.lead_id, a.addr IS NOT NULL AS answered, a.ts AS answered_at, a.catch_all, a.credits_used,
         lower(regexp_replace(a.raw, '^[ \t]+|[ \t]+$', '', 'g')) AS raw, coalesce(s.verification_attempts, 0) AS tried
  FROM stale s LEFT JOIN answers a
    ON a.addr = lower(regexp_replace(s.email, '^[ \t]+|[ \t]+$', '', 'g')) AND a.lead_id = s.lead_id
), v AS (
  SELECT *, CASE WHEN NOT answered THEN NULL WHEN raw = 'verified' THEN 'valid'
                 WHEN raw IS NULL OR raw = '' THEN CASE WHEN tried >= 2 THEN 'no_result' ELSE 'pending' END
                 ELSE raw END AS verdict
  FROM j
)
SELECT rank, email, lead_id, answered_at, verdict, catch_all,
       CASE WHEN answered THEN coalesce(credits_used, 0.25) END AS credits,
       CASE WHEN answered THEN tried + 1 ELSE tried END AS attempts,
       coalesce(verdict = 'invalid', false) AS queue_deletion
FROM v
