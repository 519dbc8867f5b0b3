-- Whole days (truncated) from addition to last update per final status.
WITH d AS (
  SELECT status, CAST(trunc((epoch_us(updated_at) - epoch_us(added_at)) / 86400000000.0) AS BIGINT) AS days
  FROM lead_state WHERE status <> 'active' AND added_at IS NOT NULL AND updated_at IS NOT NULL
)
SELECT status, count(*) AS rows, avg(days) AS mean_days, min(days) AS min_days, max(days) AS max_days
FROM d GROUP BY status
