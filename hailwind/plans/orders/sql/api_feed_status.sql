-- Where and why each feed stops.
WITH outcomes AS (SELECT * FROM {{page_outcomes}}),
asked AS (
    SELECT feed_id, unnest(range(1, count(*) + 2))::INT AS page_no FROM outcomes GROUP BY feed_id
), stops AS (
    SELECT feed_id, min(page_no) AS stop_page,
           arg_min(coalesce(reason, 'absent_page'), page_no) AS stop_reason
    FROM asked LEFT JOIN outcomes USING (feed_id, page_no)
    WHERE reason IS NOT NULL OR outcomes.page_no IS NULL
    GROUP BY feed_id
)
SELECT feed_id, stop_page, stop_reason, stop_reason IN ('http_error', 'bad_body') AS failed,
       coalesce(sum(len(records)) FILTER (page_no BETWEEN 1 AND stop_page - 1), 0)::BIGINT
           AS records_seen,
       count(*) FILTER (page_no > stop_page) AS ignored_pages
FROM stops JOIN outcomes USING (feed_id)
GROUP BY feed_id, stop_page, stop_reason
