-- Share of each campaign's sending capacity in use, per run and phase, from the run's newest count.
WITH newest AS (
  SELECT * FROM run_inventory i
  WHERE counted_at = (SELECT max(counted_at) FROM run_inventory j
                      WHERE j.run_id = i.run_id AND j.campaign_id IS NOT DISTINCT FROM i.campaign_id)
), used AS (
  SELECT run_id, campaign_id, CAST(coalesce(sum(leads) FILTER (WHERE status IN (1, 2)), 0) AS BIGINT) AS inventory
  FROM newest GROUP BY 1, 2
), r AS (
  SELECT DISTINCT run_id, phase, campaign_id FROM api_responses
), p AS (
  SELECT r.*, inventory, CAST(floor(mailboxes * daily_sends_per_mailbox * 13.0) AS BIGINT) AS capacity
  FROM r LEFT JOIN used u ON u.run_id = r.run_id AND u.campaign_id IS NOT DISTINCT FROM r.campaign_id
         LEFT JOIN campaigns c ON c.campaign_id = r.campaign_id
), s AS (
  SELECT *, round(CAST(100 AS DOUBLE) * inventory / nullif(capacity, 0), 1) AS used_pct FROM p
)
SELECT *, CASE WHEN used_pct < 70 THEN 'green' WHEN used_pct < 90 THEN 'yellow' WHEN used_pct >= 90 THEN 'red' END AS band
FROM s
