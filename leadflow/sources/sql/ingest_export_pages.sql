-- One typed row per exported record with an id, with page and 0-based position.
WITH flat AS (
  SELECT page_id, export_id, page_no, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
)
SELECT page_id, export_id, page_no, CAST(pos AS INTEGER) AS pos, it.id AS id, it.email AS email,
       coalesce(nullif(it.campaign_id, ''), nullif(it.campaign, '')) AS campaign_id, it.status AS status,
       it.email_reply_count AS email_reply_count, it.esp_code AS esp_code, it.status_text AS status_text,
       CASE WHEN regexp_full_match(it.timestamp_created, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast(it.timestamp_created AS TIMESTAMPTZ) END AS created_at,
       coalesce(it.payload.pause_until, '') <> '' AS paused
FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
