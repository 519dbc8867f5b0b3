-- Class, success, retriable and request id of every response.
SELECT response_id,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN 'ok' WHEN status_code = 404 THEN '404'
            WHEN status_code = 429 THEN '429' WHEN status_code BETWEEN 400 AND 499 THEN '4xx' ELSE '5xx' END AS class,
       (status_code BETWEEN 200 AND 299) OR status_code = 404 AS success,
       status_code = 429 OR status_code >= 500 AS retriable,
       CASE WHEN text IS NULL OR text = '' THEN 'unknown'
            ELSE coalesce(nullif(regexp_extract(text, '(?i)"request[_-]?id":\s*"([^"]+)"', 1), ''),
                          nullif(regexp_extract(text, '(?i)"rid":\s*"([^"]+)"', 1), ''),
                          nullif(regexp_extract(text, '(?i)request[_-]?id[=:]\s*([a-zA-Z0-9-]+)', 1), ''),
                          'not-found') END AS request_id
FROM api_responses
