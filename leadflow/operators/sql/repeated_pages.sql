-- Per page: ids first seen on it within its export, stale pages, and three stale pages in a row.
WITH flat AS (SELECT export_id, page_id, page_no, unnest(items) AS it FROM export_pages),
firsts AS (
  SELECT export_id, it.id AS id, page_id FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY export_id, it.id ORDER BY page_no, page_id) = 1
), p AS (
  SELECT e.page_id, e.export_id, e.page_no,
         (SELECT count(*) FROM firsts f WHERE f.page_id = e.page_id) AS new_ids
  FROM export_pages e
), q AS (
  SELECT *, new_ids = 0 AS stale,
         row_number() OVER (PARTITION BY export_id ORDER BY page_no, page_id) AS n,
         sum(CASE WHEN new_ids = 0 THEN 0 ELSE 1 END)
           OVER (PARTITION BY export_id ORDER BY page_no, page_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS fresh3
  FROM p
)
SELECT page_id, export_id, page_no, new_ids, stale, n >= 3 AND fresh3 = 0 AS three_in_row FROM q
