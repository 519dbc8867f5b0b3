-- Additions by UTC hour of day over the last seven days.
SELECT CAST(hour(added_at) AS INTEGER) AS hour, count(*) AS rows
FROM lead_state WHERE added_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY GROUP BY 1
