-- Reply-timing score for finished leads with replies; the rest by the rules without an unsubscribe test.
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
), g AS (
  SELECT *, (epoch_us(CASE WHEN regexp_full_match(timestamp_last_reply,
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(timestamp_last_reply AS TIMESTAMPTZ) END) - epoch_us(created)) / 60000000.0 AS minutes,
         coalesce(status = 3 AND replies > 0, false) AS scored
  FROM f
), s AS (
  SELECT *, CASE WHEN scored THEN CAST((CASE WHEN minutes < 5 THEN 2 WHEN minutes < 60 THEN 1 ELSE 0 END)
                                   + (CASE WHEN replies > 2 THEN 1 ELSE 0 END)
                                   + (CASE WHEN age = 0 THEN 1 ELSE 0 END) AS INTEGER) END AS score
  FROM g
), d AS (
  SELECT id, score,
    CASE WHEN scored AND score >= 3 THEN 'auto_reply'
         WHEN scored AND score >= 1 THEN 'replied_suspicious'
         WHEN scored THEN 'replied'
         WHEN status = 3 THEN 'completed'
         WHEN esp IN (550, 551, 553) AND age >= 7 THEN 'bounced_hard'
         WHEN esp IN (421, 450, 451) THEN 'soft_bounce'
         WHEN status = 1 AND age >= 90 THEN 'stale_active'
         ELSE 'in_sequence' END AS reason
  FROM s
)
SELECT id, score, reason IN ('replied_suspicious', 'replied', 'completed', 'bounced_hard', 'stale_active') AS should_drain, reason
FROM d
