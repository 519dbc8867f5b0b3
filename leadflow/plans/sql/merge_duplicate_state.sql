-- Repeated enrolments of the tracked state as one row per address and campaign.
WITH s AS (
  SELECT * REPLACE (lower(trim(email, ' ' || chr(9))) AS email),
         row_number() OVER (ORDER BY updated_at DESC NULLS LAST, added_at DESC NULLS LAST, status NULLS LAST, lead_id NULLS LAST) AS place
  FROM lead_state
)
SELECT email, campaign_id, arg_min_null(status, place) AS status, arg_min(lead_id, place) FILTER (lead_id IS NOT NULL) AS lead_id,
       min(added_at) AS added_at, max(updated_at) AS updated_at, max(last_drain_check) AS last_drain_check,
       count(*) AS merged_rows, count(DISTINCT lead_id) AS lead_ids
FROM s GROUP BY email, campaign_id
