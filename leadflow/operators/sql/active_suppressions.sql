-- Suppression rows with is_active true or NULL, address and domain lower-cased.
SELECT id, lower(email) AS email, lower(domain) AS domain, source, reason, added_date, true AS is_active
FROM suppressions
WHERE is_active IS NULL OR is_active
