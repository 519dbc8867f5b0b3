-- Rows added in the last 30 days with verification timing, cost and sendability.
SELECT email, lead_id, verification_status,
       date_diff('minute', added_at, verified_at) AS minutes_to_verify,
       date_diff('hour', added_at, TIMESTAMPTZ '2024-01-31 00:00:00+00') AS hours_since,
       verification_credits_used * 0.01 AS cost,
       CASE WHEN verification_status IN ('valid', 'accept_all') THEN 'sendable'
            WHEN verification_status IN ('invalid', 'risky') THEN 'not_sendable'
            WHEN verification_status = 'pending' THEN 'pending'
            WHEN verification_status IS NULL THEN 'not_verified' ELSE 'unknown' END AS category
FROM lead_state WHERE added_at > TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 30 DAY
