-- Removal attempts of the deletion queue, settled from the latest delete response of each lead id.
WITH q AS (
  SELECT * FROM (
    SELECT row_number() OVER (ORDER BY coalesce(last_deletion_attempt, updated_at) NULLS FIRST, email NULLS FIRST,
                                       lead_id NULLS FIRST) AS rank, *,
           coalesce(regexp_matches(lead_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$'), false) AS valid_id
    FROM lead_state WHERE deletion_status = 'queued' AND deletion_attempts < 5
  ) WHERE rank <= 30
), a AS (
  SELECT lead_id, status_code, text FROM api_responses WHERE phase = 'delete' AND coalesce(lead_id, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY ts DESC, response_id DESC) = 1
)
SELECT q.rank, q.email, q.lead_id, q.campaign_id, q.deletion_attempts,
       CAST(CASE WHEN NOT q.valid_id THEN 400 ELSE a.status_code END AS INTEGER) AS status_code,
       CASE WHEN NOT q.valid_id THEN 'failed' WHEN a.lead_id IS NULL THEN 'not_sent'
            WHEN a.status_code BETWEEN 200 AND 299 OR a.status_code = 404 THEN 'done' ELSE 'failed' END AS outcome,
       CASE WHEN NOT q.valid_id THEN 'lead id is not a UUIDv4' ELSE coalesce(a.text, '') END AS error
FROM q LEFT JOIN a ON a.lead_id = q.lead_id
