-- Four risk flags, the domain record check and the send decision of every pool address.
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
    coalesce(domain IN ('10minutemail.com', 'guerrillamail.com', 'mailinator.com', 'tempmail.org', 'temp-mail.org',
                        'throwaway.email', 'getnada.com', 'maildrop.cc', '33mail.com'), false) AS disposable,
    coalesce(local IN ('info', 'admin', 'support', 'help', 'sales', 'contact', 'webmaster', 'postmaster', 'noreply',
                       'no-reply'), false) AS role,
    coalesce((CASE WHEN length(local) = 0 THEN NULL
                   ELSE length(regexp_replace(local, '[^0-9]', '', 'g')) / length(local) END) > 0.7
             OR regexp_matches(local, '\d{6,}') OR regexp_matches(local, '[a-z]\d{4,}'), false) AS suspicious,
    coalesce(domain IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com'), false) AS free
  FROM p
), s AS (
  SELECT *,
    CASE WHEN NOT syntax_ok OR NOT domain_ok OR disposable THEN 'invalid'
         WHEN role OR suspicious THEN 'risky'
         WHEN domain IN ('shopify.com', 'wordpress.com', 'wix.com', 'squarespace.com') THEN 'accept_all'
         ELSE 'valid' END AS status
  FROM f
)
SELECT platform_domain, address, disposable, role, suspicious, free, domain_ok, status,
       status IN ('valid', 'accept_all') AS should_send
FROM s
