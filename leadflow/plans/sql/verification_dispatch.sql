-- All checks and removals that are due, once per lead, in batches of 100 and 30, longest waiting first.
WITH r AS (
  SELECT 'check' AS kind, lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, lead_id,
         verification_triggered_at AS since, coalesce(verification_attempts, 0) AS attempts
  FROM lead_state
  WHERE verification_status IN ('', 'pending') AND coalesce(verification_attempts, 0) < 2
    AND verification_triggered_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 10 MINUTE
  UNION ALL
  SELECT 'remove', lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')), lead_id,
         coalesce(last_deletion_attempt, updated_at), deletion_attempts
  FROM lead_state
  WHERE deletion_status = 'queued' AND deletion_attempts < 5
    AND regexp_full_match(lead_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}')
), g AS (
  SELECT kind, email, lead_id, CASE WHEN count(*) = count(since) THEN min(since) END AS since, max(attempts) + 1 AS attempt
  FROM r GROUP BY ALL
)
SELECT kind, email, lead_id, attempt,
       (row_number() OVER (PARTITION BY kind ORDER BY since NULLS FIRST, email NULLS FIRST, lead_id NULLS FIRST) - 1)
         // CASE kind WHEN 'check' THEN 100 ELSE 30 END + 1 AS batch_no
FROM g
