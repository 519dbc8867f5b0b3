-- Rows, active rows, first and last addition per campaign.
SELECT campaign_id, count(*) AS total, count(*) FILTER (WHERE status = 'active') AS active,
       min(added_at) AS first_added, max(added_at) AS last_added
FROM lead_state GROUP BY campaign_id
