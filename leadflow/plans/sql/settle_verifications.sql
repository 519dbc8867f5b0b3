-- Every tracked row after the newest verifier answer of its lead; only answers newer than the row's own count.
WITH a AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, lead_id, ts, credits_used,
         coalesce(lower(regexp_replace(verification_status, '^[ \t]+|[ \t]+$', '', 'g')), '') AS raw
  FROM verification_results WHERE lead_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')), lead_id
                             ORDER BY ts DESC, raw IN ('', 'pending'), credits_used DESC NULLS LAST, raw) = 1
), d AS (
  SELECT lead_id, status_code BETWEEN 200 AND 299 OR status_code = 404 AS gone
  FROM api_responses WHERE phase = 'delete' AND coalesce(lead_id, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY ts DESC, response_id DESC) = 1
), j AS (
  SELECT s.*, a.ts, a.credits_used, a.ts IS NOT NULL AND (s.verified_at IS NULL OR s.verified_at < a.ts) AS hit,
         CASE WHEN a.raw = 'verified' THEN 'valid'
              WHEN a.raw = '' THEN CASE WHEN coalesce(s.verification_attempts, 0) >= 2 THEN 'no_result' ELSE 'pending' END
              ELSE a.raw END AS verdict, coalesce(d.gone, false) AS gone
  FROM lead_state s
  LEFT JOIN a ON a.email = lower(regexp_replace(s.email, '^[ \t]+|[ \t]+$', '', 'g')) AND a.lead_id = s.lead_id
  LEFT JOIN d ON d.lead_id = s.lead_id
)
SELECT email, campaign_id, lead_id,
       CASE WHEN hit AND verdict = 'invalid' AND gone THEN 'deleted' ELSE status END AS status,
       CASE WHEN hit THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' ELSE updated_at END AS updated_at,
       CASE WHEN hit AND verdict = 'invalid' AND gone THEN 'invalid_deleted' WHEN hit THEN verdict ELSE verification_status END AS verification_status,
       CASE WHEN hit THEN coalesce(verification_attempts, 0) + 1 ELSE verification_attempts END AS verification_attempts,
       CASE WHEN hit THEN coalesce(credits_used, 0.25) ELSE verification_credits_used END AS verification_credits_used,
       CASE WHEN hit THEN ts ELSE verified_at END AS verified_at,
       CASE WHEN hit AND verdict = 'invalid' THEN CASE WHEN gone THEN 'done' ELSE 'queued' END ELSE deletion_status END AS deletion_status,
       CASE WHEN hit AND verdict = 'invalid' AND NOT gone THEN 0 ELSE deletion_attempts END AS deletion_attempts
FROM j
