-- Install time in the strict UTC form only, and the tier by calendar days since it.
WITH parsed AS (
  SELECT platform_domain,
         CASE WHEN regexp_full_match(klaviyo_installed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(klaviyo_installed_at, '%Y-%m-%dT%H:%M:%SZ') END AS installed_at
  FROM store_leads
)
SELECT platform_domain, installed_at,
       CASE WHEN CAST(installed_at AS DATE) >= DATE '2024-01-31' - INTERVAL 90 DAY THEN 'HOT'
            WHEN CAST(installed_at AS DATE) >= DATE '2024-01-31' - INTERVAL 365 DAY THEN 'WARM'
            ELSE 'COLD' END AS tier
FROM parsed
