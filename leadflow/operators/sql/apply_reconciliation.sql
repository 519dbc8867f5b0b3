-- Next state after reconciliation: mismatches take the remote status, local-only keys are marked deleted remotely.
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
), change AS (
  SELECT l.email, l.campaign_id,
         CASE WHEN r.email IS NULL AND r.campaign_id IS NULL AND r.remote_status IS NULL THEN 'deleted_from_instantly'
              ELSE r.remote_status END AS new_status
  FROM local l LEFT JOIN remote r
    ON l.email IS NOT DISTINCT FROM r.email AND l.campaign_id IS NOT DISTINCT FROM r.campaign_id
  WHERE r.remote_status IS NULL OR l.local_status IS DISTINCT FROM r.remote_status
)
SELECT s.email, s.campaign_id, CASE WHEN c.new_status IS NOT NULL THEN c.new_status ELSE s.status END AS status,
       s.lead_id, s.added_at, CASE WHEN c.new_status IS NOT NULL THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' ELSE s.updated_at END AS updated_at
FROM lead_state s LEFT JOIN change c
  ON s.email IS NOT DISTINCT FROM c.email AND s.campaign_id IS NOT DISTINCT FROM c.campaign_id
