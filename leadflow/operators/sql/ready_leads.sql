-- Eligible rows that are neither active in a sequence nor finished in the last 90 days.
WITH eligible AS (
  SELECT l.* FROM store_leads l
  WHERE l.email IS NOT NULL AND l.klaviyo_active
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.email) = lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')))
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.domain) = lower(l.platform_domain))
)
SELECT lower(e.platform_domain) AS platform_domain, lower(e.email) AS email, e.merchant_name,
       e.estimated_sales_yearly, e.klaviyo_installed_at,
       CASE WHEN e.estimated_sales_yearly < 1000000 THEN 'SMB' ELSE 'Midsize' END AS sequence_target
FROM eligible e
WHERE NOT EXISTS (SELECT 1 FROM lead_state s WHERE s.status = 'active' AND lower(s.email) = lower(e.email))
  AND NOT EXISTS (SELECT 1 FROM lead_history h
                  WHERE h.completed_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 90 DAY
                    AND lower(h.email) = lower(e.email))
