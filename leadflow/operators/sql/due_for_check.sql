-- Exported ids untracked, never checked, or last checked at least 24 hours ago.
WITH ids AS (
  SELECT DISTINCT it.id AS id FROM (SELECT unnest(items) AS it FROM export_pages)
  WHERE it.id IS NOT NULL AND it.id <> ''
), s AS (
  SELECT lead_id, max(last_drain_check) AS last_check FROM lead_state WHERE lead_id IS NOT NULL GROUP BY lead_id
)
SELECT ids.id, s.lead_id IS NOT NULL AS tracked, s.last_check
FROM ids LEFT JOIN s ON s.lead_id = ids.id
WHERE s.lead_id IS NULL OR s.last_check IS NULL
   OR s.last_check <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
