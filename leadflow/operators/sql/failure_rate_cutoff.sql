-- Per run, the first attempt after the fifth whose running failure rate passes 80 percent.
WITH r AS (
  SELECT run_id, seq, status_code,
         row_number() OVER w AS n,
         sum(CASE WHEN (status_code BETWEEN 200 AND 299) OR status_code = 404 THEN 0 ELSE 1 END) OVER w AS fails
  FROM api_responses
  WINDOW w AS (PARTITION BY run_id ORDER BY seq, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), c AS (
  SELECT run_id, seq AS cutoff_seq, CAST(fails AS DOUBLE) / n AS rate_at_cutoff FROM r
  WHERE n > 5 AND CAST(fails AS DOUBLE) / n > 0.8 AND status_code NOT IN (400, 0)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n) = 1
)
SELECT a.run_id, c.cutoff_seq, c.rate_at_cutoff, count(*) FILTER (WHERE a.seq > c.cutoff_seq) AS attempts_after
FROM api_responses a LEFT JOIN c ON c.run_id = a.run_id
GROUP BY a.run_id, c.cutoff_seq, c.rate_at_cutoff
