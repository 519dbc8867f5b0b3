-- Active rows checked within the day whose exact address has a completed exported record.
SELECT email, campaign_id, lead_id, last_drain_check FROM lead_state
WHERE status = 'active' AND last_drain_check > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
  AND email IN (SELECT it.email FROM (SELECT unnest(items) AS it FROM export_pages) WHERE it.status = 3)
