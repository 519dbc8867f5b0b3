-- Leads in sequence per campaign at the end of every day.
WITH l AS (
  SELECT lower(trim(email, ' ' || chr(9))) AS addr, campaign_id, min(added_at) AS entry,
         CASE WHEN NOT coalesce(bool_or(status IN ('active', 'pending')), false) THEN greatest(min(added_at), coalesce(max(updated_at), min(added_at))) END AS leave
  FROM lead_state GROUP BY 1, 2 HAVING entry IS NOT NULL
), k AS (
  SELECT campaign_id, entry, CASE WHEN leave <= TIMESTAMP '2024-01-31' THEN leave END AS leave FROM l WHERE entry <= TIMESTAMP '2024-01-31'
), d AS (
  SELECT campaign_id, CAST(unnest(generate_series(date_trunc('day', min(entry)), TIMESTAMP '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM k GROUP BY campaign_id
)
SELECT d.campaign_id, day, count(*) FILTER (CAST(entry AS DATE) = day) AS entered, count(*) FILTER (CAST(leave AS DATE) = day) AS exited,
       count(*) FILTER (CAST(entry AS DATE) <= day AND (leave IS NULL OR CAST(leave AS DATE) > day)) AS in_sequence
FROM d JOIN k ON d.campaign_id IS NOT DISTINCT FROM k.campaign_id GROUP BY ALL
