-- Status, reason and send decision of every pool address, first matching check wins.
WITH a AS (
  SELECT platform_domain, lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS address FROM store_leads
  WHERE email IS NOT NULL
), p AS (
  SELECT *, split_part(address, '@', 1) AS local, regexp_extract(address, '[^@]*$', 0) AS domain FROM a
), f AS (
  SELECT p.*,
    coalesce(regexp_full_match(address, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}') AND NOT contains(address, '..')
             AND NOT starts_with(address, '.') AND NOT ends_with(address, '.') AND length(local) <= 64
             AND length(domain) <= 255, false) AS syntax_ok,
    coalesce(domain IN (SELECT lower(d.domain) FROM domain_checks d
                        WHERE coalesce(d.has_mx, false) OR coalesce(d.has_a, false)), false) AS domain_ok,
    CASE WHEN length(local) = 0 THEN NULL
         ELSE length(regexp_replace(local, '[^0-9]', '', 'g')) / length(local) END AS digits
  FROM p
), c AS (
  SELECT *,
    CASE WHEN NOT syntax_ok THEN 'bad_syntax'
         WHEN NOT domain_ok THEN 'unknown_domain'
         WHEN domain IN ('10minutemail.com', 'guerrillamail.com', 'mailinator.com', 'tempmail.org', 'temp-mail.org',
                         'throwaway.email', 'getnada.com', 'maildrop.cc', '33mail.com', 'yopmail.com')
           THEN 'disposable_domain'
         WHEN local IN ('info', 'admin', 'support', 'help', 'sales', 'contact', 'webmaster', 'postmaster', 'noreply',
                        'no-reply', 'marketing') THEN 'role_account'
         WHEN coalesce(regexp_matches(local, '\d{6,}') OR (length(local) > 3 AND digits > 0.7)
                       OR regexp_full_match(local, '[a-z]{1,2}\d{4,}') OR regexp_full_match(local, '\d+[a-z]{1,2}\d+')
                       OR regexp_full_match(local, '(test|temp|fake)\d*'), false) THEN 'suspicious_local_part'
         WHEN domain IN ('shopify.com', 'myshopify.com', 'wordpress.com', 'wix.com')
              OR regexp_matches(domain, 'shopify|wordpress|wix|squarespace|weebly|godaddy|bluehost')
           THEN 'catch_all_domain'
         ELSE 'ok' END AS reason
  FROM f
)
SELECT platform_domain, address,
       CASE WHEN reason IN ('bad_syntax', 'unknown_domain', 'disposable_domain') THEN 'invalid'
            WHEN reason IN ('role_account', 'suspicious_local_part') THEN 'risky'
            WHEN reason = 'catch_all_domain' THEN 'accept_all' ELSE 'valid' END AS status,
       reason,
       reason IN ('ok', 'catch_all_domain') AS should_send
FROM c
