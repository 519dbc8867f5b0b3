-- Errors mentioning verification_failed per stored address over the last week.
SELECT email, count(*) AS errors, max(occurred_at) AS last_at
FROM dead_letters
WHERE occurred_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY AND error_text LIKE '%verification_failed%' AND email IS NOT NULL
GROUP BY email
