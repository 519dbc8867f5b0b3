-- Error-log rows for failed attempts; the id is the MD5 of run and sequence number, shaped as a UUID.
WITH f AS (
  SELECT *, md5(concat_ws(chr(31), run_id, CAST(seq AS VARCHAR))) AS h,
         CAST(json_object('email', email, 'lead_id', lead_id, 'campaign_id', campaign_id) AS VARCHAR) AS payload
  FROM api_responses WHERE NOT coalesce((status_code BETWEEN 200 AND 299) OR status_code = 404, false)
)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
         || substr(h, 21, 12) AS id,
       ts AS occurred_at, phase, email, campaign_id, payload, CAST(status_code AS BIGINT) AS http_status,
       substr(coalesce(text, ''), 1, 500) || substr(payload, 1, 500) AS error_text, CAST(1 AS BIGINT) AS retry_count
FROM f
