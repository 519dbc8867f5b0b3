-- Rows, distinct statuses and their sorted list per UTC update date of the last week.
SELECT CAST(updated_at AS DATE) AS day, count(*) AS rows, count(DISTINCT status) AS statuses,
       coalesce(string_agg(DISTINCT status, ', ' ORDER BY status), '') AS status_list
FROM lead_state WHERE updated_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY GROUP BY 1
