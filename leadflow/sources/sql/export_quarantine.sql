-- Exported records without an id, with page, position and the whole record as JSON (NULL fields kept).
WITH flat AS (
  SELECT page_id, export_id, page_no, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
)
SELECT page_id, export_id, page_no, CAST(pos AS INTEGER) AS pos, 'missing_id' AS reason,
       CAST(json_object('id', it.id, 'email', it.email, 'campaign', it.campaign, 'campaign_id', it.campaign_id,
                        'status', it.status, 'email_reply_count', it.email_reply_count,
                        'email_open_count', it.email_open_count, 'email_click_count', it.email_click_count,
                        'esp_code', it.esp_code, 'status_text', it.status_text,
                        'timestamp_created', it.timestamp_created, 'timestamp_updated', it.timestamp_updated,
                        'timestamp_last_reply', it.timestamp_last_reply,
                        'timestamp_last_contact', it.timestamp_last_contact, 'company_name', it.company_name,
                        'verification_status', it.verification_status,
                        'payload', CASE WHEN it.payload IS NULL THEN NULL
                                        ELSE json_object('pause_until', it.payload.pause_until) END) AS VARCHAR) AS record
FROM flat WHERE it.id IS NULL OR it.id = ''
