-- Reply events (first delivery) with the out-of-office and automatic-reply patterns their text matches.
WITH r AS (
  SELECT * FROM lead_events
  WHERE event_type IN ('reply_received', 'auto_reply_received') AND message_text IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), m AS (
  SELECT event_id, email,
         list_filter(['out of office', 'away from office', 'not in the office', 'currently out of office',
                      'away until', 'will be out', 'temporary away', 'on vacation', 'on leave', 'on holiday',
                      'maternity leave', 'paternity leave', 'sick leave', 'automatic reply', 'auto.?response',
                      'auto.?reply', 'automated message', 'this is an automated', 'thank you for your email',
                      'we have received your', 'your message has been received', 'delivery receipt',
                      'read receipt', 'message delivered', 'system generated', 'do not reply', 'noreply',
                      'no-reply'], lambda p: regexp_matches(lower(message_text), p)) AS matched
  FROM r
)
SELECT event_id, email, len(matched) > 0 AS flagged, matched FROM m
