-- The mean score per ten seconds of writing time.
SELECT time_bucket(INTERVAL 10 SECOND, tweet_timestamp) AS window_start,
       window_start + INTERVAL 10 SECOND AS window_end,
       count(*) AS post_count, avg(sentiment_score) AS avg_sentiment
FROM {{scored_messages}}
WHERE tweet_timestamp IS NOT NULL
GROUP BY window_start
