-- Checks pending or blank for ten minutes or more under the retry limit, oldest first.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY verification_triggered_at, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, lead_id, verification_triggered_at, verification_attempts
  FROM lead_state
  WHERE verification_status IN ('', 'pending') AND verification_triggered_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 10 MINUTE
    AND coalesce(verification_attempts, 0) < 2
) WHERE rank <= 100
