-- Local against remote status per exact (email, campaign_id) key, NULLs equal.
WITH flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), remote AS (
  SELECT it.email AS email, it.campaign_id AS campaign_id,
         CASE WHEN it.status IN (1, 2, 6) THEN 'active' WHEN it.status = 3 THEN 'completed'
              WHEN it.status = 4 THEN 'unsubscribed' WHEN it.status = 5 THEN 'bounced_hard'
              WHEN it.status = 7 THEN 'replied' ELSE 'unknown_' || CAST(it.status AS VARCHAR) END AS remote_status
  FROM flat
  QUALIFY row_number() OVER (PARTITION BY it.email, it.campaign_id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), local AS (
  SELECT email, campaign_id, status AS local_status FROM lead_state
  QUALIFY row_number() OVER (PARTITION BY email, campaign_id ORDER BY updated_at DESC NULLS LAST,
                                                                    status NULLS FIRST, lead_id NULLS FIRST) = 1
)
SELECT CASE WHEN l.is_l THEN l.email ELSE r.email END AS email,
       CASE WHEN l.is_l THEN l.campaign_id ELSE r.campaign_id END AS campaign_id,
       l.local_status, r.remote_status,
       CASE WHEN NOT coalesce(l.is_l, false) THEN 'remote_only' WHEN NOT coalesce(r.is_r, false) THEN 'local_only'
            WHEN l.local_status IS NOT DISTINCT FROM r.remote_status THEN 'match' ELSE 'mismatch' END AS class
FROM (SELECT *, true AS is_l FROM local) l
FULL OUTER JOIN (SELECT *, true AS is_r FROM remote) r
  ON l.email IS NOT DISTINCT FROM r.email AND l.campaign_id IS NOT DISTINCT FROM r.campaign_id
