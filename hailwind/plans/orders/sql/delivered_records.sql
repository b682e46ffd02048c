-- The records before the end of each feed that does not fail.
SELECT feed_id, page_no, generate_subscripts(records, 1)::INT AS record_no,
       unnest(records) AS record
FROM {{page_outcomes}} JOIN {{api_feed_status}} USING (feed_id)
WHERE NOT failed AND page_no BETWEEN 1 AND stop_page - 1
