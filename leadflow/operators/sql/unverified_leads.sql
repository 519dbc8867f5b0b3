-- Leads waiting for verification: overdue (oldest 100), poll (newest 500) and fresh (newest 200).
WITH overdue AS (
  SELECT 'overdue' AS mode,
         row_number() OVER (ORDER BY added_at NULLS LAST, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, lead_id, added_at
  FROM lead_state
  WHERE (verification_status IS NULL OR verification_status IN ('pending', 'unknown')) AND status <> 'deleted'
    AND lead_id IS NOT NULL
    AND (verification_triggered_at IS NULL OR verification_triggered_at <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR)
), poll AS (
  SELECT 'poll' AS mode,
         row_number() OVER (ORDER BY added_at DESC NULLS LAST, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, lead_id, added_at
  FROM lead_state
  WHERE (verification_status IS NULL OR verification_status = 'pending') AND lead_id IS NOT NULL
    AND added_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 7 DAY
), fresh AS (
  SELECT 'fresh' AS mode,
         row_number() OVER (ORDER BY added_at DESC NULLS LAST, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, lead_id, added_at
  FROM lead_state
  WHERE (verification_status IS NULL OR verification_status IN ('pending', 'error')) AND status = 'active'
    AND added_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 2 HOUR
)
SELECT * FROM overdue WHERE rank <= 100
UNION ALL SELECT * FROM poll WHERE rank <= 500
UNION ALL SELECT * FROM fresh WHERE rank <= 200
