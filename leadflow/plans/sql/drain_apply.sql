-- Next state after the removals of one drain run that succeeded: matching rows take the drain reason.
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
  SELECT queued.qpos, queued.lead_id, queued.email, queued.campaign_id,
         CASE WHEN c.id IS NULL THEN 'missing' ELSE c.reason END AS reason
  FROM queued LEFT JOIN c ON c.id = queued.lead_id
), removals AS (
  SELECT row_number() OVER (ORDER BY qpos) - 1 AS position, lead_id, email, campaign_id, reason
  FROM d WHERE reason IS NOT NULL
), answers AS (
  SELECT lead_id, status_code FROM api_responses WHERE phase = 'remove' AND coalesce(lead_id, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY ts DESC, response_id DESC) = 1
), ok AS (
  SELECT r.*, lower(regexp_replace(r.email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr
  FROM removals r JOIN answers a ON a.lead_id = r.lead_id
  WHERE a.status_code BETWEEN 200 AND 299 OR a.status_code = 404
), batch AS (
  SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY addr, campaign_id ORDER BY position) = 1
), updated AS (
  SELECT s.email, s.campaign_id, CASE WHEN b.addr IS NOT NULL THEN b.reason ELSE s.status END AS status, s.lead_id,
         s.added_at, CASE WHEN b.addr IS NOT NULL THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' ELSE s.updated_at END AS updated_at,
         s.last_drain_check, s.verification_status, s.verification_attempts, s.deletion_status
  FROM lead_state s LEFT JOIN batch b
    ON b.addr = lower(regexp_replace(s.email, '^[ \t]+|[ \t]+$', '', 'g')) AND b.campaign_id = s.campaign_id
), inserted AS (
  SELECT b.email, b.campaign_id, b.reason AS status, b.lead_id, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS added_at, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS updated_at,
         CAST(NULL AS TIMESTAMPTZ) AS last_drain_check, CAST(NULL AS VARCHAR) AS verification_status,
         CAST(NULL AS BIGINT) AS verification_attempts, CAST(NULL AS VARCHAR) AS deletion_status
  FROM batch b
  WHERE NOT EXISTS (SELECT 1 FROM lead_state s
                    WHERE lower(regexp_replace(s.email, '^[ \t]+|[ \t]+$', '', 'g')) = b.addr
                      AND s.campaign_id = b.campaign_id)
)
SELECT * FROM updated UNION ALL SELECT * FROM inserted
