-- Bounce percentage per campaign, verified against unverified addresses.
SELECT campaign_id, coalesce(verification_status IN ('valid', 'accept_all', 'verified'), false) AS verified,
       count(*) AS rows, count(*) FILTER (WHERE status = 'bounced_hard') AS bounced,
       round(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE status = 'bounced_hard') / count(*), 2) AS bounce_pct
FROM lead_state GROUP BY 1, 2
