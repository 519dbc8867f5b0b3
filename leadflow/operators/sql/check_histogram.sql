-- Drain checks per UTC date and hour of the last week, the twenty latest groups.
SELECT day, hour, rows FROM (
  SELECT CAST(last_drain_check AS DATE) AS day, CAST(hour(last_drain_check) AS INTEGER) AS hour, count(*) AS rows
  FROM lead_state WHERE last_drain_check > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY GROUP BY 1, 2
) ORDER BY day DESC, hour DESC LIMIT 20
