-- Size and age of the verification backlog.
SELECT count(*) AS rows, min(added_at) AS oldest, max(added_at) AS newest,
       date_diff('hour', min(added_at), TIMESTAMPTZ '2024-01-31 00:00:00+00') AS age_hours
FROM lead_state
WHERE verification_status = 'pending' OR (verification_status IS NULL AND added_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR)
