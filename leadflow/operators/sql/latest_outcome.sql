-- Newest completed or replied outcome per lower-cased address within 120 days.
SELECT email, status_final, completed_at, campaign_id FROM (
  SELECT lower(email) AS email, status_final, completed_at, campaign_id,
         row_number() OVER (PARTITION BY lower(email)
                            ORDER BY completed_at DESC, created_at DESC NULLS LAST, status_final DESC) AS rn
  FROM lead_history
  WHERE status_final IN ('completed', 'replied') AND completed_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 120 DAY
) WHERE rn = 1
