-- The ten commonest errors of the last day by phase and text, and of the drain phase in 30 days by code too.
WITH recent AS (
  SELECT phase, CAST(NULL AS BIGINT) AS http_status, error_text, count(*) AS count, max(occurred_at) AS latest
  FROM dead_letters WHERE occurred_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR GROUP BY phase, error_text
), drain AS (
  SELECT phase, http_status, error_text, count(*) AS count, max(occurred_at) AS latest
  FROM dead_letters WHERE phase = 'drain' AND occurred_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 DAY GROUP BY phase, http_status, error_text
), ranked AS (
  SELECT 'recent' AS mode, row_number() OVER (ORDER BY count DESC, latest DESC NULLS LAST, phase NULLS FIRST,
         http_status NULLS FIRST, error_text NULLS FIRST) AS rank, * FROM recent
  UNION ALL
  SELECT 'drain', row_number() OVER (ORDER BY count DESC, latest DESC NULLS LAST, phase NULLS FIRST,
         http_status NULLS FIRST, error_text NULLS FIRST), * FROM drain
)
SELECT mode, CAST(rank AS INTEGER) AS rank, phase, http_status, error_text, count, latest FROM ranked WHERE rank <= 10
