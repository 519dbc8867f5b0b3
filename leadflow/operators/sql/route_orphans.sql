-- Exported leads with no campaign and the segment their company name suggests.
WITH flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.* FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)
SELECT id, email, company_name,
       CASE WHEN regexp_matches(lower(company_name), 'corp|inc|llc|limited|enterprise') THEN 'Midsize'
            ELSE 'SMB' END AS segment
FROM latest WHERE coalesce(campaign_id, '') = '' AND coalesce(campaign, '') = ''
