-- Finished outcomes updated within seven days and within 24 hours.
SELECT w.label AS "window", s.status, count(*) AS rows, min(s.updated_at) AS first_at, max(s.updated_at) AS last_at
FROM lead_state s, (VALUES ('7 days', INTERVAL 7 DAY), ('24 hours', INTERVAL 24 HOUR)) w(label, span)
WHERE s.status IN ('replied', 'completed', 'unsubscribed', 'bounced_hard') AND s.updated_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - w.span
GROUP BY 1, 2
