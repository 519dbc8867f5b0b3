-- Weekly enrolments per campaign and how many of them had each kind of event afterwards.
WITH e AS (
  SELECT *, lower(trim(email, ' ' || chr(9))) AS addr FROM lead_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, ts, event_type, email NULLS LAST, campaign_id NULLS LAST, new_status NULLS LAST) = 1
), s AS (
  SELECT lower(trim(email, ' ' || chr(9))) AS addr, campaign_id, min(added_at) AS start
  FROM lead_state WHERE campaign_id IS NOT NULL AND added_at IS NOT NULL GROUP BY ALL
), l AS (
  SELECT s.addr, s.campaign_id, start, list(DISTINCT event_type) FILTER (event_type IS NOT NULL) AS kinds
  FROM s LEFT JOIN e ON e.addr = s.addr AND e.campaign_id = s.campaign_id AND e.ts >= start GROUP BY ALL
)
SELECT CAST(date_trunc('week', start) AS DATE) AS week, campaign_id, count(*) AS enrolled,
       count(*) FILTER (list_contains(kinds, 'email_sent')) AS mailed, count(*) FILTER (list_contains(kinds, 'email_opened')) AS opened,
       count(*) FILTER (list_contains(kinds, 'link_clicked')) AS clicked, count(*) FILTER (list_contains(kinds, 'reply_received')) AS replied,
       count(*) FILTER (list_contains(kinds, 'email_bounced')) AS bounced, count(*) FILTER (list_contains(kinds, 'lead_unsubscribed')) AS unsubscribed,
       replied / nullif(mailed, 0) AS reply_rate
FROM l GROUP BY 1, 2
