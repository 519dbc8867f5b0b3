-- Per verdict and overall: rows, credits and time range of the last 24 hours.
SELECT verification_status AS verdict, GROUPING(verification_status) = 1 AS is_total, count(*) AS rows,
       coalesce(sum(verification_credits_used), 0) AS credits, min(verified_at) AS first_at,
       max(verified_at) AS last_at
FROM lead_state
WHERE verified_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AND verification_status IS NOT NULL
GROUP BY ROLLUP (verification_status)
