-- Every due row ranked in queue order, grouped into batches of 1000 with the rest as 6+.
WITH due AS (
  SELECT s.* FROM lead_state s
  WHERE s.status IN ('active', 'pending')
    AND s.campaign_id IN (SELECT campaign_id FROM campaigns WHERE is_active)
    AND (s.last_drain_check IS NULL OR s.last_drain_check <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR)
), ranked AS (
  SELECT row_number() OVER (ORDER BY coalesce(last_drain_check, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                                     email, lead_id, added_at) AS rank
  FROM due
)
SELECT CASE WHEN (rank - 1) // 1000 + 1 <= 5 THEN CAST((rank - 1) // 1000 + 1 AS VARCHAR) ELSE '6+' END AS batch,
       count(*) AS rows, min(rank) AS first_rank, max(rank) AS last_rank
FROM ranked GROUP BY 1
