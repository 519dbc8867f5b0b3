-- Pool rows with an address and the e-mail tool active, not matched by an active suppression on address or domain.
SELECT l.platform_domain, l.email, l.merchant_name, l.estimated_sales_yearly, l.klaviyo_installed_at
FROM store_leads l
WHERE l.email IS NOT NULL
  AND l.klaviyo_active
  AND NOT EXISTS (
    SELECT 1 FROM suppressions s
    WHERE coalesce(s.is_active, true)
      AND lower(s.email) = lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')))
  AND NOT EXISTS (
    SELECT 1 FROM suppressions s
    WHERE coalesce(s.is_active, true) AND lower(s.domain) = lower(l.platform_domain))
