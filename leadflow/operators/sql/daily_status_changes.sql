-- Non-active rows per UTC update date and status over the last 30 days.
SELECT CAST(updated_at AS DATE) AS day, status, count(*) AS rows
FROM lead_state WHERE status <> 'active' AND updated_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1, 2
