-- What each policy for malformed messages stores.
SELECT policy, policy = 'fail' AND bad > 0 AS failed,
       CASE WHEN policy = 'keep' THEN total WHEN NOT failed THEN total - bad END AS rows_out,
       CASE WHEN policy = 'keep' THEN bad WHEN NOT failed THEN 0 END AS corrupt_rows
FROM (SELECT count(*) AS total, count(*) FILTER (is_malformed) AS bad FROM {{post_parse_messages}}),
     unnest(['keep', 'drop', 'fail']) AS policies(policy)
