-- Exported leads that the tracked state lacks, as new state rows.
WITH i AS (
  SELECT page_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM export_pages
), r AS (
  SELECT item.email AS email, item.campaign_id AS campaign_id, item.status AS code, item.id AS id, item.timestamp_created AS created
  FROM i WHERE item.email <> ''
  QUALIFY row_number() OVER (PARTITION BY item.email, item.campaign_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)
SELECT email, campaign_id,
       CASE WHEN code IN (1, 2, 6) THEN 'active' WHEN code = 3 THEN 'completed' WHEN code = 4 THEN 'unsubscribed' WHEN code = 5 THEN 'bounced_hard'
            WHEN code = 7 THEN 'replied' ELSE 'unknown_' || code END AS status,
       nullif(id, '') AS lead_id,
       coalesce(CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN CAST(TRY_CAST(created AS TIMESTAMPTZ) AS TIMESTAMP) END,
                TIMESTAMP '2024-01-31') AS added_at,
       TIMESTAMP '2024-01-31' AS updated_at
FROM r WHERE NOT EXISTS (SELECT 1 FROM lead_state s WHERE s.email = r.email AND s.campaign_id IS NOT DISTINCT FROM r.campaign_id)
