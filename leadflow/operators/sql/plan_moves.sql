-- Per active (address, campaign): whether the first exported record of the address is missing, there or elsewhere.
WITH t AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, campaign_id AS target_campaign_id
  FROM lead_state WHERE status = 'active'
), flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), r AS (
  SELECT lower(regexp_replace(it.email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr, it.id AS remote_id,
         it.campaign_id AS from_campaign
  FROM flat WHERE it.email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(it.email, '^[ \t]+|[ \t]+$', '', 'g'))
                             ORDER BY fetched_at, page_id, pos) = 1
)
SELECT t.email, t.target_campaign_id,
       CASE WHEN r.addr IS NULL THEN 'not_found'
            WHEN r.from_campaign IS NOT DISTINCT FROM t.target_campaign_id THEN 'already_there' ELSE 'move' END AS action,
       r.remote_id, r.from_campaign
FROM t LEFT JOIN r ON r.addr = t.email
