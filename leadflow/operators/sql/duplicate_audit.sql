-- Pages, rows, distinct ids and addresses and duplicates per export and item campaign.
WITH flat AS (SELECT export_id, page_id, unnest(items) AS it FROM export_pages)
SELECT export_id, nullif(it.campaign_id, '') AS campaign_id, count(DISTINCT page_id) AS pages, count(*) AS rows,
       count(DISTINCT it.id) AS ids,
       count(DISTINCT lower(regexp_replace(it.email, '^[ \t]+|[ \t]+$', '', 'g'))) AS addresses,
       count(*) - count(DISTINCT it.id) AS duplicates, CAST(NULL AS BIGINT) AS gap
FROM flat GROUP BY 1, 2
