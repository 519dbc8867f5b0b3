-- Live drain rules, first match wins, over the latest record of each exported id.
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
), r AS (
  SELECT id, email, campaign_id,
    CASE WHEN status = 3 AND replies > 0 AND paused THEN 1
         WHEN status = 3 AND replies > 0 THEN 2
         WHEN status = 3 THEN 3
         WHEN status IN (1, 2) AND replies > 0 AND paused THEN 4
         WHEN status = 1 AND age >= 90 THEN 5
         WHEN esp IN (550, 551, 553) AND age >= 7 THEN 6
         WHEN esp IN (550, 551, 553) THEN 7
         WHEN esp IN (421, 450, 451) THEN 8
         WHEN unsub THEN 9
         ELSE 10 END AS rule
  FROM f
)
SELECT id, email, campaign_id, rule IN (2, 3, 5, 6, 9) AS should_drain,
       CASE rule WHEN 1 THEN 'auto_reply' WHEN 2 THEN 'replied' WHEN 3 THEN 'completed' WHEN 4 THEN 'auto_reply'
                 WHEN 5 THEN 'stale_active' WHEN 6 THEN 'bounced_hard' WHEN 7 THEN 'bounce_grace'
                 WHEN 8 THEN 'soft_bounce' WHEN 9 THEN 'unsubscribed' ELSE 'in_sequence' END AS reason,
       CAST(rule AS INTEGER) AS rule, rule IN (1, 4) AS auto_reply
FROM r
