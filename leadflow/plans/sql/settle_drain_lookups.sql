-- The newest lookup of every lead: what it found, the drain reason by the live rules, and when it was checked.
WITH l AS (
  SELECT * FROM lead_lookups QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY ts DESC, response_id DESC) = 1
), p AS (
  SELECT lead_id, campaign_id, ts, status_code,
         CASE WHEN status_code BETWEEN 200 AND 299 AND json_valid(text) AND json_type(text) = 'OBJECT' THEN CAST(text AS JSON) END AS body
  FROM l
), f AS (
  SELECT lead_id, campaign_id, ts, status_code, coalesce(body ->> 'id', '') <> '' AS found,
         CAST(body ->> 'status' AS INT) AS status, coalesce(CAST(body ->> 'email_reply_count' AS INT), 0) AS replies,
         coalesce(CAST(body ->> 'esp_code' AS INT), 0) AS esp, coalesce(body -> 'payload' ->> 'pause_until', '') <> '' AS paused,
         coalesce(contains(lower(body ->> 'status_text'), 'unsubscribed'), false) AS unsub,
         coalesce(CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(
           CASE WHEN regexp_full_match(body ->> 'timestamp_created', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(body ->> 'timestamp_created' AS TIMESTAMPTZ) END)) / 86400000000.0) AS BIGINT), 0) AS age
  FROM p
)
SELECT lead_id, campaign_id,
       CASE WHEN found THEN 'found' WHEN status_code = 404 THEN 'missing' WHEN status_code = 429 THEN 'rate_limited'
            WHEN status_code >= 500 THEN 'server_error' ELSE 'other_error' END AS outcome,
       CASE WHEN NOT found THEN CASE WHEN status_code = 404 THEN 'missing' END
            WHEN status = 3 AND replies > 0 AND paused THEN NULL
            WHEN status = 3 AND replies > 0 THEN 'replied'
            WHEN status = 3 THEN 'completed'
            WHEN status IN (1, 2) AND replies > 0 AND paused THEN NULL
            WHEN status = 1 AND age >= 90 THEN 'stale_active'
            WHEN esp IN (550, 551, 553) AND age >= 7 THEN 'bounced_hard'
            WHEN esp IN (550, 551, 553, 421, 450, 451) THEN NULL
            WHEN unsub THEN 'unsubscribed' END AS reason,
       CASE WHEN found OR status_code = 404 THEN ts END AS checked_at
FROM f
