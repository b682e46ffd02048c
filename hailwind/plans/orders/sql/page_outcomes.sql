-- Each page's records, and the reason why its feed stops there, if it does.
WITH bodies AS (
    SELECT *, CASE WHEN try(json_type(response_body)) = 'OBJECT' THEN response_body END AS body
    FROM api_pages
)
SELECT feed_id, page_no, json_extract(body, '$.results[*]') AS records,
       CASE WHEN http_status >= 400 THEN 'http_error'
            WHEN body IS NULL THEN 'bad_body'
            WHEN json_type(body, '$.results') NOT IN ('ARRAY', 'NULL') THEN 'bad_body'
            WHEN len(records) = 0 THEN 'no_results' END AS reason
FROM bodies
