-- Checked queue of one drain run, counted per outcome (each drain reason, or kept).
WITH due AS (
  SELECT s.* FROM lead_state s
  WHERE s.status IN ('active', 'pending')
    AND s.campaign_id IN (SELECT campaign_id FROM campaigns WHERE is_active)
    AND (s.last_drain_check IS NULL OR s.last_drain_check <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR)
), q AS (
  SELECT *, row_number() OVER (ORDER BY coalesce(last_drain_check, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                                        email NULLS FIRST, lead_id NULLS FIRST, campaign_id NULLS LAST) AS qpos
  FROM due
), top AS (SELECT * FROM q WHERE qpos <= 50),
queued AS (
  SELECT * FROM top WHERE coalesce(lead_id, '') <> '' QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY qpos) = 1
), flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.*, CASE WHEN regexp_full_match(it.timestamp_created,
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(it.timestamp_created AS TIMESTAMPTZ) END AS created
  FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), f AS (
  SELECT id, status,
         coalesce(CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(created)) / 86400000000.0) AS BIGINT), 0) AS age,
         coalesce(email_reply_count, 0) AS replies, coalesce(esp_code, 0) AS esp,
         coalesce(payload.pause_until, '') <> '' AS paused,
         coalesce(contains(lower(status_text), 'unsubscribed'), false) AS unsub
  FROM latest
), c AS (
  SELECT id,
    CASE WHEN status = 3 AND replies > 0 AND paused THEN NULL
         WHEN status = 3 AND replies > 0 THEN 'replied'
         WHEN status = 3 THEN 'completed'
         WHEN status IN (1, 2) AND replies > 0 AND paused THEN NULL
         WHEN status = 1 AND age >= 90 THEN 'stale_active'
         WHEN esp IN (550, 551, 553) AND age >= 7 THEN 'bounced_hard'
         WHEN esp IN (550, 551, 553, 421, 450, 451) THEN NULL
         WHEN unsub THEN 'unsubscribed' END AS reason
  FROM f
), d AS (
  SELECT CASE WHEN c.id IS NULL THEN 'missing' ELSE coalesce(c.reason, 'kept') END AS outcome
  FROM queued LEFT JOIN c ON c.id = queued.lead_id
)
SELECT outcome, count(*) AS leads FROM d GROUP BY outcome
