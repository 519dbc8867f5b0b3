-- Whether each enrolment request got an id back and the lead sits in the campaign asked for.
WITH items AS (SELECT unnest(items) AS it FROM export_pages), r AS (
  SELECT a.*, (a.status_code BETWEEN 200 AND 299) AND coalesce(a.lead_id, '') <> '' AS got_id,
         EXISTS (SELECT 1 FROM items WHERE it.id = a.lead_id AND it.id <> '') AS exported,
         EXISTS (SELECT 1 FROM items WHERE it.id = a.lead_id AND it.id <> '' AND it.campaign_id = a.campaign_id) AS placed
  FROM api_responses a WHERE a.phase = 'enrol'
)
SELECT response_id, email, campaign_id, lead_id, got_id AND placed AS confirmed,
       CASE WHEN NOT got_id THEN 'no_id' WHEN NOT exported THEN 'not_exported'
            WHEN NOT placed THEN 'wrong_campaign' ELSE 'ok' END AS reason
FROM r
