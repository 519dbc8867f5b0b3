-- Engagement counts per remote status over the latest record of each id.
WITH flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.*, CASE WHEN regexp_full_match(it.timestamp_created,
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(it.timestamp_created AS TIMESTAMPTZ) END AS created
  FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), f AS (
  SELECT *, coalesce(CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(created)) / 86400000000.0) AS BIGINT), 0) AS age,
         coalesce(email_reply_count, 0) AS replies, coalesce(esp_code, 0) AS esp,
         coalesce(payload.pause_until, '') <> '' AS paused,
         coalesce(contains(lower(status_text), 'unsubscribed'), false) AS unsub
  FROM latest
)
SELECT status, count(*) AS leads,
       count(*) FILTER (WHERE email_reply_count > 0) AS replied,
       count(*) FILTER (WHERE NOT coalesce(email_reply_count > 0, false)) AS not_replied,
       count(*) FILTER (WHERE email_open_count > 0) AS opened,
       count(*) FILTER (WHERE esp_code IN (550, 551, 553)) AS hard_bounced,
       count(*) FILTER (WHERE floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(created)) / 86400000000.0) >= 90) AS old
FROM f GROUP BY status
