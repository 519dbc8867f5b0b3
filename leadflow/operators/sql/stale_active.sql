-- Active rows not updated for a day (oldest 20) and the ten earliest-added active rows.
WITH a AS (
  SELECT s.*, coalesce(c.segment, 'unknown') AS campaign_label
  FROM lead_state s LEFT JOIN campaigns c ON c.campaign_id = s.campaign_id WHERE s.status = 'active'
)
SELECT * FROM (
  SELECT 'stale' AS list,
         row_number() OVER (ORDER BY updated_at, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, campaign_id, campaign_label, updated_at, added_at,
         CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(updated_at)) / 3600000000.0) AS BIGINT) AS hours_stale
  FROM a WHERE updated_at < TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
) WHERE rank <= 20
UNION ALL
SELECT * FROM (
  SELECT 'earliest' AS list,
         row_number() OVER (ORDER BY added_at NULLS LAST, email NULLS FIRST, lead_id NULLS FIRST) AS rank,
         email, campaign_id, campaign_label, updated_at, added_at, CAST(NULL AS BIGINT) AS hours_stale
  FROM a
) WHERE rank <= 10
