-- Exported leads per campaign and status name; records without a campaign count as unassigned.
WITH flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.* FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), named AS (
  SELECT CASE WHEN coalesce(l.campaign_id, '') = '' THEN 'unassigned' ELSE l.campaign_id END AS campaign_id,
         CASE l.status WHEN 1 THEN 'active' WHEN 2 THEN 'paused' WHEN 3 THEN 'completed' WHEN -1 THEN 'bounced'
                       WHEN -2 THEN 'unsubscribed' WHEN -3 THEN 'skipped'
                       ELSE 'unknown_' || coalesce(CAST(l.status AS VARCHAR), 'null') END AS status_name,
         coalesce(l.status IN (1, 2) AND c.is_active, false) AS live
  FROM latest l LEFT JOIN campaigns c ON c.campaign_id = l.campaign_id
)
SELECT campaign_id, status_name, count(*) AS leads, bool_or(live) AS in_inventory FROM named GROUP BY 1, 2
