-- Rows per verdict and lifecycle status.
SELECT verification_status, status, count(*) AS rows
FROM lead_state WHERE verification_status IS NOT NULL GROUP BY 1, 2
