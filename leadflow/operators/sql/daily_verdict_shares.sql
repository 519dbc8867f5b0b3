-- Count and share of each verdict within each UTC verification date.
WITH g AS (
  SELECT CAST(verified_at AS DATE) AS day, verification_status, count(*) AS c FROM lead_state
  WHERE verified_at IS NOT NULL GROUP BY 1, 2
)
SELECT day, verification_status, c AS count,
       round(CAST(100 AS DOUBLE) * c / sum(c) OVER (PARTITION BY day), 2) AS pct
FROM g
