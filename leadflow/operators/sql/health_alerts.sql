-- Bounce rate of the last day, inventory against its alert level, and hours since the last enrolment.
WITH e AS (
  SELECT * FROM lead_events WHERE ts > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), b AS (
  SELECT CASE WHEN count(*) FILTER (WHERE event_type = 'email_sent') = 0 THEN NULL
              ELSE CAST(count(*) FILTER (WHERE event_type = 'email_bounced') AS DOUBLE)
                   / count(*) FILTER (WHERE event_type = 'email_sent') END AS rate
  FROM e
), flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.* FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), inv AS (
  SELECT count(*) AS n FROM latest l JOIN campaigns c ON c.campaign_id = l.campaign_id
  WHERE l.status IN (1, 2) AND c.is_active
), last AS (SELECT max(added_at) AS t FROM lead_state)
SELECT 'bounce_rate' AS "check", rate AS value,
       CASE WHEN rate >= 0.05 THEN 'critical' WHEN rate >= 0.03 THEN 'warn' ELSE 'ok' END AS level FROM b
UNION ALL
SELECT 'inventory', CAST(n AS DOUBLE), CASE WHEN n >= 24500 THEN 'critical' ELSE 'ok' END FROM inv
UNION ALL
SELECT 'no_enrolment', (epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(t)) / 3600000000.0,
       CASE WHEN t IS NULL OR t <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR THEN 'critical' ELSE 'ok' END FROM last
