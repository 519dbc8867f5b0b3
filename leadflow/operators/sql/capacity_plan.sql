-- Inventory, capacity limit, this run's target and utilisation.
WITH flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.* FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), inv AS (
  SELECT count(*) AS inventory FROM latest l JOIN campaigns c ON c.campaign_id = l.campaign_id
  WHERE l.status IN (1, 2) AND c.is_active
)
SELECT inventory, CAST(8840 AS BIGINT) AS "limit",
       CASE WHEN inventory >= 24000 THEN 0 ELSE greatest(0, least(8840 - inventory, 100)) END AS target,
       round(100.0 * inventory / 8840, 1) AS utilisation
FROM inv
