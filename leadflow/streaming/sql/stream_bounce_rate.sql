-- Sent and bounced events per campaign in 24-hour windows sliding by one hour, each event id once.
WITH e AS (
  SELECT * FROM lead_events WHERE event_type IN ('email_sent', 'email_bounced')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS LAST, ts NULLS LAST,
                                                    campaign_id NULLS FIRST, event_type NULLS FIRST) = 1
), w AS (
  SELECT campaign_id, event_type, date_trunc('hour', ts) - to_hours(k) AS window_start
  FROM e, range(0, 24) t(k)
), g AS (
  SELECT campaign_id, window_start, window_start + INTERVAL 24 HOUR AS window_end,
         count(*) FILTER (WHERE event_type = 'email_sent') AS sent,
         count(*) FILTER (WHERE event_type = 'email_bounced') AS bounced
  FROM w GROUP BY 1, 2
)
SELECT campaign_id, window_start, window_end, sent, bounced,
       CASE WHEN sent = 0 THEN NULL ELSE CAST(bounced AS DOUBLE) / sent END AS rate,
       CASE WHEN sent > 0 AND CAST(bounced AS DOUBLE) / sent >= 0.05 THEN 'critical'
            WHEN sent > 0 AND CAST(bounced AS DOUBLE) / sent >= 0.03 THEN 'warn' ELSE 'ok' END AS level
FROM g
