-- Distinct lower-cased addresses of the suppression and block lists, with list membership.
WITH a AS (
  SELECT lower(email) AS email, true AS in_dnc, false AS in_blocked FROM suppressions WHERE email IS NOT NULL
  UNION ALL
  SELECT lower(email), false, true FROM blocked_addresses WHERE email IS NOT NULL
)
SELECT email, bool_or(in_dnc) AS in_dnc, bool_or(in_blocked) AS in_blocked FROM a GROUP BY email
