-- Errors per UTC date and phase of the last week, the ten latest groups.
SELECT day, phase, count, max_error FROM (
  SELECT CAST(occurred_at AS DATE) AS day, phase, count(*) AS count, max(error_text) AS max_error
  FROM dead_letters WHERE occurred_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY GROUP BY 1, 2
) ORDER BY day DESC, phase NULLS FIRST LIMIT 10
