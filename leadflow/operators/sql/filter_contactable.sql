-- Eligible rows whose lower-cased address is well formed and not a role account.
WITH eligible AS (
  SELECT l.* FROM store_leads l
  WHERE l.email IS NOT NULL AND l.klaviyo_active
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.email) = lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')))
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.domain) = lower(l.platform_domain))
)
SELECT platform_domain, email FROM eligible
WHERE email <> ''
  AND regexp_full_match(lower(email), '[a-z0-9._%+\-]+@[a-z0-9.\-]+\.[a-z]{2,}')
  AND NOT regexp_matches(lower(email), '^(info|support|help|sales|hello|admin|contact|team|noreply|no-reply)@')
