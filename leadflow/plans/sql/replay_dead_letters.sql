-- Failed operations: succeeded since, worth another try, or for a person to look at.
WITH d AS (
  SELECT phase, nullif(lower(trim(email, ' ' || chr(9))), '') AS email, campaign_id, count(*) AS failures, max(occurred_at) AS last_failed_at,
         first(http_status ORDER BY occurred_at DESC NULLS LAST, id DESC) AS last_status
  FROM dead_letters GROUP BY 1, 2, 3
), p AS (
  SELECT * FROM (VALUES ('enrol', 'enrol'), ('drain', 'remove'), ('deletion', 'delete'), ('verification', 'verify_trigger')) t(phase, request)
)
SELECT d.*, CASE
    WHEN EXISTS (SELECT 1 FROM api_responses a JOIN p ON a.phase = p.request
                 WHERE p.phase = d.phase AND lower(trim(a.email, ' ' || chr(9))) = d.email AND a.campaign_id IS NOT DISTINCT FROM d.campaign_id
                   AND a.ts > d.last_failed_at AND (a.status_code BETWEEN 200 AND 299 OR a.status_code = 404)) THEN 'settled'
    WHEN last_status = 404 AND phase IN ('drain', 'deletion') THEN 'settled'
    WHEN phase IN (SELECT phase FROM p) AND email IS NOT NULL AND (last_status IS NULL OR last_status IN (0, 429) OR last_status >= 500) THEN 'retry'
    ELSE 'review' END AS outcome
FROM d
