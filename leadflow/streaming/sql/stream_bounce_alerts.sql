-- The first sliding day in which each campaign's bounce rate reached 3 and 5 percent.
WITH e AS (
  SELECT * FROM lead_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts, event_type, campaign_id NULLS LAST) = 1
), w AS (
  SELECT campaign_id, unnest(generate_series(date_trunc('hour', ts) - INTERVAL 23 HOUR, date_trunc('hour', ts), INTERVAL 1 HOUR)) AS window_start,
         event_type
  FROM e WHERE event_type IN ('email_sent', 'email_bounced')
), r AS (
  SELECT campaign_id, window_start, count(*) FILTER (event_type = 'email_sent') AS sent,
         count(*) FILTER (event_type = 'email_bounced') AS bounced
  FROM w GROUP BY ALL HAVING sent > 0
)
SELECT campaign_id, level, window_start, window_start + INTERVAL 24 HOUR AS window_end, sent, bounced, bounced / sent AS rate
FROM r JOIN (VALUES ('warn', 0.03), ('critical', 0.05)) t(level, least) ON bounced / sent >= least
QUALIFY row_number() OVER (PARTITION BY campaign_id, level ORDER BY window_start) = 1
