-- Windows are closed if they ended at least a minute before the newest post was written.
-- This is the result for a topic that arrives as one batch, in which no post is late.
SELECT *, IF(window_end <= (SELECT max(tweet_timestamp) - INTERVAL 1 MINUTE
                            FROM {{post_parse_messages}}), 'closed', 'open') AS status
FROM {{sentiment_window_average_stream}}
