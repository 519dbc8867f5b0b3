-- Next queued removals under the attempt limit; ids that are not UUIDv4 fail with 400.
SELECT rank, email, lead_id, deletion_attempts, valid_id, CASE WHEN NOT valid_id THEN 400 END AS precheck_code
FROM (
  SELECT row_number() OVER (ORDER BY coalesce(last_deletion_attempt, updated_at) NULLS FIRST, email NULLS FIRST,
                                     lead_id NULLS FIRST) AS rank,
         email, lead_id, deletion_attempts,
         coalesce(regexp_matches(lead_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}$'), false) AS valid_id
  FROM lead_state WHERE deletion_status = 'queued' AND deletion_attempts < 5
) WHERE rank <= 30
