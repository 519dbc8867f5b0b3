-- Which side holds each distinct (email, campaign_id) key, NULLs equal.
SELECT email, campaign_id,
       CASE WHEN bool_or(l) AND bool_or(r) THEN 'both' WHEN bool_or(r) THEN 'remote_minus_local'
            ELSE 'local_minus_remote' END AS side
FROM (
  SELECT email, campaign_id, true AS l, false AS r FROM lead_state
  UNION ALL
  SELECT it.email, it.campaign_id, false, true FROM (SELECT unnest(items) AS it FROM export_pages)
) GROUP BY email, campaign_id
