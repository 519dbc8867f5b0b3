-- Of open rows: total, checked in 24 and 48 hours, and due.
SELECT count(*) AS total,
       count(*) FILTER (WHERE last_drain_check > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR) AS checked_24h,
       count(*) FILTER (WHERE last_drain_check > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 48 HOUR) AS checked_48h,
       count(*) FILTER (WHERE last_drain_check IS NULL OR last_drain_check < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR) AS due
FROM lead_state WHERE status IN ('active', 'pending')
