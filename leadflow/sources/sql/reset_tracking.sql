-- Rows of each table before and after a reset of the tracking.
SELECT 'lead_state' AS table_name, count(*) AS rows_before, 0 AS rows_after FROM lead_state
UNION ALL SELECT 'lead_history', count(*), 0 FROM lead_history
UNION ALL SELECT 'dead_letters', count(*), 0 FROM dead_letters
UNION ALL SELECT 'suppressions', count(*), count(*) FROM suppressions
UNION ALL SELECT 'blocked_addresses', count(*), count(*) FROM blocked_addresses
