-- Per distinct pool address: every reason it is or is not ready.
WITH leads AS (
  SELECT *, lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr,
         CASE WHEN regexp_full_match(klaviyo_installed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN CAST(try_cast(klaviyo_installed_at AS TIMESTAMPTZ) AS DATE) END AS install_date
  FROM store_leads
), dnc AS (SELECT * FROM suppressions WHERE coalesce(is_active, true)),
eligible AS (
  SELECT l.* FROM store_leads l
  WHERE l.email IS NOT NULL AND l.klaviyo_active
    AND NOT EXISTS (SELECT 1 FROM dnc s WHERE lower(s.email) = lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')))
    AND NOT EXISTS (SELECT 1 FROM dnc s WHERE lower(s.domain) = lower(l.platform_domain))
), ready AS (
  SELECT DISTINCT regexp_replace(lower(e.email), '^[ \t]+|[ \t]+$', '', 'g') AS addr FROM eligible e
  WHERE NOT EXISTS (SELECT 1 FROM lead_state s WHERE s.status = 'active' AND lower(s.email) = lower(e.email))
    AND NOT EXISTS (SELECT 1 FROM lead_history h
                    WHERE h.completed_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 90 DAY
                      AND lower(h.email) = lower(e.email))
), src AS (
  SELECT addr, bool_or(coalesce(has_email, false)) AS has_email, max(install_date) AS install,
         max(estimated_sales_yearly) AS sales
  FROM leads WHERE addr IS NOT NULL GROUP BY addr
), sup AS (
  SELECT lower(email) AS addr FROM dnc WHERE email IS NOT NULL
  UNION SELECT l.addr FROM leads l JOIN dnc d ON lower(d.domain) = lower(l.platform_domain)
), hist AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr, max(completed_at) AS last_completed
  FROM lead_history GROUP BY 1
)
SELECT w.addr AS email, s.addr IS NOT NULL AS in_source, coalesce(s.has_email, false) AS has_email,
       CAST(date_diff('day', s.install, DATE '2024-01-31') AS INTEGER) AS install_days,
       CASE WHEN s.addr IS NULL THEN NULL WHEN s.sales < 1000000 THEN 'SMB' ELSE 'Midsize' END AS segment,
       w.addr IN (SELECT addr FROM sup WHERE addr IS NOT NULL) AS suppressed,
       w.addr IN (SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) FROM blocked_addresses) AS blocked,
       w.addr IN (SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) FROM lead_state
                  WHERE status = 'active') AS enrolled,
       h.last_completed,
       coalesce(date_diff('day', CAST(h.last_completed AS DATE), DATE '2024-01-31') < 90, false) AS in_cooldown,
       w.addr IN (SELECT addr FROM ready WHERE addr IS NOT NULL) AS ready
FROM (SELECT DISTINCT addr FROM leads WHERE addr IS NOT NULL) w
LEFT JOIN src s ON s.addr = w.addr LEFT JOIN hist h ON h.addr = w.addr
