-- The first ten (active row, completed history row) pairs of one exact address, newest completion first.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY h.completed_at DESC NULLS LAST, s.email, s.campaign_id NULLS FIRST,
                                     h.campaign_id NULLS FIRST, s.added_at NULLS FIRST) AS rank,
         s.email, s.campaign_id AS state_campaign_id, s.added_at, h.campaign_id AS history_campaign_id, h.completed_at
  FROM lead_state s JOIN lead_history h ON h.email = s.email
  WHERE s.status = 'active' AND h.status_final = 'completed'
) WHERE rank <= 10
