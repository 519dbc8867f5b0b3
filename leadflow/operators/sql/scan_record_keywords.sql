-- Which scalar fields of each exported record contain which keywords, ignoring case.
WITH flat AS (
  SELECT page_id, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), fields AS (
  SELECT page_id, CAST(pos AS INTEGER) AS pos, it.id AS id, unnest([
    {'field': 'id', 'text': it.id}, {'field': 'email', 'text': it.email},
    {'field': 'campaign', 'text': it.campaign}, {'field': 'campaign_id', 'text': it.campaign_id},
    {'field': 'status', 'text': CAST(it.status AS VARCHAR)},
    {'field': 'email_reply_count', 'text': CAST(it.email_reply_count AS VARCHAR)},
    {'field': 'email_open_count', 'text': CAST(it.email_open_count AS VARCHAR)},
    {'field': 'email_click_count', 'text': CAST(it.email_click_count AS VARCHAR)},
    {'field': 'esp_code', 'text': CAST(it.esp_code AS VARCHAR)}, {'field': 'status_text', 'text': it.status_text},
    {'field': 'timestamp_created', 'text': it.timestamp_created},
    {'field': 'timestamp_updated', 'text': it.timestamp_updated},
    {'field': 'timestamp_last_reply', 'text': it.timestamp_last_reply},
    {'field': 'timestamp_last_contact', 'text': it.timestamp_last_contact},
    {'field': 'company_name', 'text': it.company_name},
    {'field': 'verification_status', 'text': it.verification_status},
    {'field': 'payload.pause_until', 'text': it.payload.pause_until}]) AS f
  FROM flat
)
SELECT page_id, pos, id, f.field AS field, k.keyword
FROM fields, (VALUES ('unsubscribe'), ('bounce'), ('reply'), ('pause'), ('auto')) k(keyword)
WHERE f.text IS NOT NULL AND contains(lower(f.text), k.keyword)
