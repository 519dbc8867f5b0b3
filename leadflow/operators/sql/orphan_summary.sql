-- Assigned and unassigned exported leads, overall and created in the last day, and verdicts of recent orphans.
WITH flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.*, CASE WHEN regexp_full_match(it.timestamp_created,
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(it.timestamp_created AS TIMESTAMPTZ) END AS created
  FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), x AS (
  SELECT coalesce(campaign_id, '') = '' AND coalesce(campaign, '') = '' AS orphan,
         coalesce(created > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR, false) AS recent, verification_status
  FROM latest
)
SELECT 'all' AS scope, 'assigned' AS "group", count(*) FILTER (WHERE NOT orphan) AS count FROM x
UNION ALL SELECT 'all', 'unassigned', count(*) FILTER (WHERE orphan) FROM x
UNION ALL SELECT 'recent', 'assigned', count(*) FILTER (WHERE recent AND NOT orphan) FROM x
UNION ALL SELECT 'recent', 'unassigned', count(*) FILTER (WHERE recent AND orphan) FROM x
UNION ALL SELECT 'recent_orphan_verdict', coalesce(verification_status, 'none'), count(*) FROM x
          WHERE recent AND orphan GROUP BY 2
