-- Count and share of each verdict among rows verified in the last 24 hours.
WITH g AS (
  SELECT verification_status, count(*) AS c FROM lead_state
  WHERE verified_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR GROUP BY 1
)
SELECT verification_status, c AS count, round(CAST(100 AS DOUBLE) * c / sum(c) OVER (), 2) AS pct FROM g
