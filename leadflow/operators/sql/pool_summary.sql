-- Eligible and ready counts, ready per segment (NULL sales left out) and per priority tier.
WITH eligible AS (
  SELECT l.* FROM store_leads l
  WHERE l.email IS NOT NULL AND l.klaviyo_active
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.email) = lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')))
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.domain) = lower(l.platform_domain))
), ready AS (
  SELECT e.*,
         CASE WHEN regexp_full_match(e.klaviyo_installed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN CAST(try_strptime(e.klaviyo_installed_at, '%Y-%m-%dT%H:%M:%SZ') AS DATE) END AS d
  FROM eligible e
  WHERE NOT EXISTS (SELECT 1 FROM lead_state s WHERE s.status = 'active' AND lower(s.email) = lower(e.email))
    AND NOT EXISTS (SELECT 1 FROM lead_history h
                    WHERE h.completed_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 90 DAY
                      AND lower(h.email) = lower(e.email))
), tiers AS (
  SELECT CASE WHEN d >= DATE '2024-01-31' - INTERVAL 90 DAY THEN 'HOT'
              WHEN d >= DATE '2024-01-31' - INTERVAL 365 DAY THEN 'WARM' ELSE 'COLD' END AS tier
  FROM ready
)
SELECT 'eligible' AS measure, 'all' AS value, (SELECT count(*) FROM eligible) AS count
UNION ALL SELECT 'ready', 'all', (SELECT count(*) FROM ready)
UNION ALL SELECT 'segment', 'SMB', (SELECT count(*) FROM ready WHERE estimated_sales_yearly < 1000000)
UNION ALL SELECT 'segment', 'Midsize', (SELECT count(*) FROM ready WHERE estimated_sales_yearly >= 1000000)
UNION ALL SELECT 'tier', 'HOT', (SELECT count(*) FROM tiers WHERE tier = 'HOT')
UNION ALL SELECT 'tier', 'WARM', (SELECT count(*) FROM tiers WHERE tier = 'WARM')
UNION ALL SELECT 'tier', 'COLD', (SELECT count(*) FROM tiers WHERE tier = 'COLD')
