-- Ready shops of the merchant directory: verified, with an address, unsuppressed, not finished within 90 days, and
-- untracked or tracked only after a failed verification; of repeated listings the one with the largest revenue.
WITH m AS (
  SELECT *, lower(regexp_replace(contact_email, '^[ \t]+|[ \t]+$', '', 'g')) AS email
  FROM merchants WHERE coalesce(verified, false)
), one AS (
  SELECT * FROM m WHERE coalesce(email, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY annual_revenue DESC NULLS LAST, email, location NULLS LAST, country_code NULLS LAST) = 1
), dnc AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, lower(domain) AS domain
  FROM suppressions WHERE coalesce(is_active, true)
), tracked AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email FROM lead_state
  GROUP BY 1 HAVING NOT bool_or(coalesce(status = 'verification_failed', false))
), recent AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email FROM lead_history
  WHERE completed_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 90 DAY
)
SELECT domain, email, CASE WHEN coalesce(annual_revenue, 0) < 1000000 THEN 'SMB' ELSE 'Midsize' END AS sequence_target,
       annual_revenue, location, country_code
FROM one
WHERE NOT EXISTS (SELECT 1 FROM dnc WHERE dnc.email = one.email)
  AND NOT EXISTS (SELECT 1 FROM dnc WHERE dnc.domain = lower(one.domain) AND dnc.domain <> '')
  AND NOT EXISTS (SELECT 1 FROM tracked WHERE tracked.email = one.email)
  AND NOT EXISTS (SELECT 1 FROM recent WHERE recent.email = one.email)
