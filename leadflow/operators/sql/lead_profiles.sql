-- Everything known per tracked address: state rows, history newest first, last ten errors, suppression, remote status.
WITH w AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr FROM lead_state WHERE email IS NOT NULL
), st AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr,
         list({'campaign_id': campaign_id, 'status': status, 'lead_id': lead_id, 'added_at': added_at,
               'updated_at': updated_at}
              ORDER BY added_at NULLS FIRST, campaign_id NULLS FIRST, status NULLS FIRST, lead_id NULLS FIRST,
                       updated_at NULLS FIRST) AS states
  FROM lead_state GROUP BY 1
), hi AS (
  SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr,
         list({'campaign_id': campaign_id, 'status_final': status_final, 'completed_at': completed_at}
              ORDER BY completed_at DESC NULLS LAST, campaign_id NULLS FIRST, status_final NULLS FIRST) AS history
  FROM lead_history GROUP BY 1
), er AS (
  SELECT addr, list({'occurred_at': occurred_at, 'phase': phase, 'error_text': error_text} ORDER BY rn) AS errors
  FROM (
    SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr, occurred_at, phase, error_text,
           row_number() OVER (PARTITION BY lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g'))
                              ORDER BY occurred_at DESC NULLS LAST, id) AS rn
    FROM dead_letters WHERE email IS NOT NULL
  ) WHERE rn <= 10 GROUP BY addr
), flat AS (
  SELECT page_id, fetched_at, generate_subscripts(items, 1) - 1 AS pos, unnest(items) AS it FROM export_pages
), remote AS (
  SELECT lower(regexp_replace(it.email, '^[ \t]+|[ \t]+$', '', 'g')) AS addr, it.status AS remote_status
  FROM flat WHERE it.email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lower(regexp_replace(it.email, '^[ \t]+|[ \t]+$', '', 'g'))
                             ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1
)
SELECT w.addr AS email, coalesce(st.states, []) AS states, coalesce(hi.history, []) AS history,
       coalesce(er.errors, []) AS errors,
       w.addr IN (SELECT lower(regexp_replace(email, '^[ \t]+|[ \t]+$', '', 'g')) FROM suppressions
                  WHERE email IS NOT NULL) AS suppressed,
       remote.remote_status
FROM w LEFT JOIN st ON st.addr = w.addr LEFT JOIN hi ON hi.addr = w.addr LEFT JOIN er ON er.addr = w.addr
LEFT JOIN remote ON remote.addr = w.addr
