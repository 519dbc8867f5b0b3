-- Every error of the last 24 hours, newest first.
SELECT row_number() OVER (ORDER BY occurred_at DESC, id) AS rank, id, occurred_at, phase, email, http_status, error_text
FROM dead_letters WHERE occurred_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
