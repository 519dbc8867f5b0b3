-- Newest non-sendable verdicts of the last hour and newest invalid ones of the last two hours, ten each.
WITH last_hour AS (
  SELECT 'last_hour' AS list,
         row_number() OVER (ORDER BY verified_at DESC NULLS LAST, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, lead_id, verification_status, verified_at
  FROM lead_state
  WHERE verified_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 1 HOUR AND verification_status IS NOT NULL
    AND verification_status NOT IN ('valid', 'accept_all')
), invalid_2h AS (
  SELECT 'invalid_2h' AS list,
         row_number() OVER (ORDER BY verified_at DESC NULLS LAST, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, lead_id, verification_status, verified_at
  FROM lead_state WHERE verification_status = 'invalid' AND verified_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 HOUR
)
SELECT * FROM last_hour WHERE rank <= 10 UNION ALL SELECT * FROM invalid_2h WHERE rank <= 10
