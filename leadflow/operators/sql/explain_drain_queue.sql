-- Queue conditions and hours since the last check and update of every state row.
SELECT s.email, s.campaign_id, s.lead_id,
       coalesce(s.status IN ('active', 'pending'), false) AS status_ok,
       s.campaign_id IN (SELECT campaign_id FROM campaigns WHERE is_active) AND s.campaign_id IS NOT NULL AS campaign_ok,
       s.last_drain_check IS NULL OR s.last_drain_check <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR AS due,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(s.last_drain_check)) / 3600000000.0) AS BIGINT) AS hours_since_check,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-01-31 00:00:00+00') - epoch_us(s.updated_at)) / 3600000000.0) AS BIGINT) AS hours_since_update,
       CASE WHEN s.last_drain_check IS NULL THEN 'NEVER_CHECKED'
            WHEN s.last_drain_check <= TIMESTAMPTZ '2024-01-31 00:00:00+00' - INTERVAL 24 HOUR THEN 'NEEDS_CHECK'
            ELSE 'RECENT_CHECK' END AS check_class
FROM lead_state s
