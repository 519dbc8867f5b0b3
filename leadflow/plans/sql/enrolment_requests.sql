-- One JSON request body per enrolment pick, routed to the segment's live campaign.
WITH picks AS (
WITH flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), latest AS (
  SELECT it.* FROM flat WHERE it.id IS NOT NULL AND it.id <> ''
  QUALIFY row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
), sizing AS (
  SELECT CASE WHEN n >= 24000 THEN 0 ELSE greatest(0, least(8840 - n, 100)) END AS target
  FROM (SELECT count(*) AS n FROM latest l JOIN campaigns c ON c.campaign_id = l.campaign_id
        WHERE l.status IN (1, 2) AND c.is_active)
), dnc AS (SELECT * FROM suppressions WHERE coalesce(is_active, true)),
busy AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS e FROM lead_state WHERE status = 'active'
  UNION SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) FROM lead_history
        WHERE completed_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 90 DAY
  UNION SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) FROM blocked_addresses
  UNION SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) FROM dnc
), cand AS (
  SELECT l.*, lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')) AS address,
         CASE WHEN regexp_full_match(l.klaviyo_installed_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_cast(l.klaviyo_installed_at AS TIMESTAMPTZ) END AS installed_at
  FROM store_leads l
  WHERE coalesce(l.klaviyo_active, false)
    AND coalesce(lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')), '') <> ''
    AND lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')) NOT IN (SELECT e FROM busy WHERE e IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM dnc WHERE lower(dnc.domain) = lower(l.platform_domain))
), firsts AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY address ORDER BY installed_at DESC NULLS LAST, md5(address),
                                                          platform_domain) = 1
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY installed_at DESC NULLS LAST, md5(address), platform_domain) AS rank
  FROM firsts
), routes AS (
  SELECT segment, min(campaign_id) AS campaign_id FROM campaigns
  WHERE coalesce(is_active, false) AND segment IS NOT NULL GROUP BY segment
), picked AS (
  SELECT r.*, CASE WHEN r.estimated_sales_yearly < 1000000 THEN 'SMB' ELSE 'Midsize' END AS segment
  FROM ranked r, sizing WHERE r.rank <= sizing.target
)
SELECT p.rank, p.address AS email, p.platform_domain, p.segment, routes.campaign_id,
       coalesce(p.merchant_name, '') AS company, coalesce(p.state, '') AS location,
       coalesce(p.country_code, '') AS country
FROM picked p LEFT JOIN routes ON routes.segment = p.segment
)
SELECT rank, campaign_id, email,
       CAST(json_object('email', email, 'first_name', '', 'last_name', '', 'company_name', company,
                        'campaign', campaign_id,
                        'custom_variables', json_object('company', company, 'domain', platform_domain,
                                                        'location', location, 'country', country)) AS VARCHAR) AS body
FROM picks
