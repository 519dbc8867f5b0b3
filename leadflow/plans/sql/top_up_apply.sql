-- New active rows for confirmed enrolments, with verification started where the gate allows.
WITH ok AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, campaign_id, lead_id
  FROM api_responses
  WHERE phase = 'enrol' AND status_code BETWEEN 200 AND 299 AND coalesce(lead_id, '') <> ''
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')), campaign_id
                             ORDER BY ts DESC, response_id DESC) = 1
), prior AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS email, verification_status AS v,
         verification_triggered_at AS t, verification_attempts AS n
  FROM lead_state
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g'))
                             ORDER BY coalesce(verification_triggered_at, updated_at) DESC NULLS LAST,
                                      updated_at DESC NULLS LAST, verification_attempts DESC NULLS LAST) = 1
), g AS (
  SELECT ok.*, NOT (coalesce(p.v IN ('verified', 'invalid', 'risky', 'no_result'), false)
                    OR coalesce(p.v IN ('pending', '') AND p.t > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 600 SECOND, false)
                    OR coalesce(p.n >= 3, false)) AS verify,
         coalesce(p.n, 0) AS prior_attempts
  FROM ok LEFT JOIN prior p ON p.email = ok.email
)
SELECT email, campaign_id, lead_id, 'active' AS status, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS added_at, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS updated_at,
       CASE WHEN verify THEN 'pending' END AS verification_status,
       CASE WHEN verify THEN TIMESTAMPTZ '2024-01-31 00:00:00+00' END AS verification_triggered_at,
       CASE WHEN verify THEN prior_attempts + 1 END AS verification_attempts
FROM g
