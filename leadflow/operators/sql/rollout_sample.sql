-- Rows whose address hash bucket (first 8 hex digits of md5, mod 100) is below 10.
SELECT platform_domain, email, bucket FROM (
  SELECT platform_domain, email,
         CAST(CAST(('0x' || substr(md5(email), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket
  FROM store_leads WHERE email IS NOT NULL)
WHERE bucket < 10
