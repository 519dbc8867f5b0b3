-- Ready rows whose address carries a verdict from the last 24 hours that does not allow sending.
WITH eligible AS (
  SELECT l.* FROM store_leads l
  WHERE l.email IS NOT NULL AND l.klaviyo_active
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.email) = lower(regexp_replace(l.email, '^[ \t]+|[ \t]+$', '', 'g')))
    AND NOT EXISTS (SELECT 1 FROM suppressions s WHERE coalesce(s.is_active, true)
                    AND lower(s.domain) = lower(l.platform_domain))
), ready AS (
  SELECT lower(e.email) AS email FROM eligible e
  WHERE NOT EXISTS (SELECT 1 FROM lead_state s WHERE s.status = 'active' AND lower(s.email) = lower(e.email))
    AND NOT EXISTS (SELECT 1 FROM lead_history h
                    WHERE h.completed_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 90 DAY
                      AND lower(h.email) = lower(e.email))
)
SELECT count(*) AS ready_with_failed_verdict FROM ready r
WHERE EXISTS (SELECT 1 FROM lead_state s
              WHERE s.verified_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR
                AND s.verification_status IS NOT NULL
                AND s.verification_status NOT IN ('', 'valid', 'accept_all')
                AND lower(s.email) = r.email)
