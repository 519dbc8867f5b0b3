-- Attempts, successes, failures, success rate and pace per run, phase and campaign.
WITH g AS (
  SELECT run_id, phase, campaign_id, count(*) AS attempted,
         count(*) FILTER (WHERE status_code BETWEEN 200 AND 299 OR status_code = 404) AS succeeded,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000.0 AS minutes
  FROM api_responses GROUP BY 1, 2, 3
)
SELECT run_id, phase, campaign_id, attempted, succeeded, attempted - succeeded AS failed,
       round(CAST(100 AS DOUBLE) * succeeded / attempted, 1) AS success_rate, minutes,
       CASE WHEN minutes = 0 THEN NULL ELSE attempted / minutes END AS per_minute
FROM g
