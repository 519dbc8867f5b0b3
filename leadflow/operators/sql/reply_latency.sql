-- Minutes from creation to last reply for ids whose two times are zoned ISO text.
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
), m AS (
  SELECT id, (epoch_us(try_cast(timestamp_last_reply AS TIMESTAMPTZ)) - epoch_us(created)) / 60000000.0 AS minutes
  FROM f
  WHERE created IS NOT NULL
    AND regexp_full_match(timestamp_last_reply, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
)
SELECT id, minutes, CASE WHEN minutes < 5 THEN 'under_5m' WHEN minutes < 60 THEN 'under_1h'
                         WHEN minutes < 1440 THEN 'under_24h' ELSE 'later' END AS band
FROM m
