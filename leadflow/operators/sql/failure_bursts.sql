-- Per run, where a breaker trips: over 8 failures in a full window of ten, or three 429s since the latest success.
WITH r AS (
  SELECT run_id, seq, status_code, (status_code BETWEEN 200 AND 299) OR status_code = 404 AS ok,
         row_number() OVER w AS n,
         sum(CASE WHEN (status_code BETWEEN 200 AND 299) OR status_code = 404 THEN 0 ELSE 1 END)
           OVER (PARTITION BY run_id ORDER BY seq, response_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS win_fails,
         sum(CASE WHEN status_code = 429 THEN 1 ELSE 0 END) OVER w AS q429
  FROM api_responses
  WINDOW w AS (PARTITION BY run_id ORDER BY seq, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), s AS (
  SELECT *, max(CASE WHEN ok THEN q429 END)
              OVER (PARTITION BY run_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q_at_ok
  FROM r
), t AS (
  SELECT run_id, seq AS trip_seq,
         CASE WHEN n >= 10 AND win_fails > 8 THEN 'window' ELSE 'rate_limit' END AS trip_reason
  FROM s WHERE (n >= 10 AND win_fails > 8) OR q429 - coalesce(q_at_ok, 0) >= 3
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY n) = 1
)
SELECT a.run_id, count(*) AS attempts, t.trip_seq, t.trip_reason,
       count(*) FILTER (WHERE a.seq > t.trip_seq) AS attempts_after
FROM api_responses a LEFT JOIN t ON t.run_id = a.run_id
GROUP BY a.run_id, t.trip_seq, t.trip_reason
