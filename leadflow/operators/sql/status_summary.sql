-- Rows per status with first addition and last update.
SELECT status, count(*) AS rows, min(added_at) AS first_added, max(updated_at) AS last_updated
FROM lead_state GROUP BY status
