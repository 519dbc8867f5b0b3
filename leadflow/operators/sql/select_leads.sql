-- The first 100 ready rows by newest strict-format install time, md5 of the address, then domain.
WITH eligible AS (
  SELECT l.* FROM store_leads l
  WHERE l.email IS NOT NULL AND l.klaviyo_active
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.email) = lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')))
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.domain) = lower(l.platform_domain))
), ready AS (
  SELECT lower(e.platform_domain) AS platform_domain, lower(e.email) AS email, e.klaviyo_installed_at,
         CASE WHEN e.estimated_sales_yearly < 1000000 THEN 'SMB' ELSE 'Midsize' END AS sequence_target
  FROM eligible e
  WHERE NOT EXISTS (SELECT 1 FROM lead_state s WHERE s.status = 'active' AND lower(s.email) = lower(e.email))
    AND NOT EXISTS (SELECT 1 FROM lead_history h
                    WHERE h.completed_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 90 DAY
                      AND lower(h.email) = lower(e.email))
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(klaviyo_installed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
                 THEN try_strptime(klaviyo_installed_at, '%Y-%m-%dT%H:%M:%SZ') END AS installed_at
  FROM ready WHERE email <> ''
)
SELECT row_number() OVER (ORDER BY installed_at DESC NULLS LAST, md5(email), platform_domain) AS rank,
       platform_domain, email, sequence_target, installed_at,
       CASE WHEN CAST(installed_at AS DATE) >= DATE '2024-01-31' - INTERVAL 90 DAY THEN 'HOT'
            WHEN CAST(installed_at AS DATE) >= DATE '2024-01-31' - INTERVAL 365 DAY THEN 'WARM'
            ELSE 'COLD' END AS tier
FROM parsed
ORDER BY rank
LIMIT 100
