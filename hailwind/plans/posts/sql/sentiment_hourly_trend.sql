-- Each hour's mean score and that of the 24 hours before it.
SELECT date_trunc('hour', tweet_timestamp) AS post_hour, count(*) AS post_count,
       avg(sentiment_score) AS avg_sentiment,
       coalesce(sum(count(*)) OVER baseline, 0)::BIGINT AS baseline_posts,
       sum(sum(sentiment_score)) OVER baseline / baseline_posts AS baseline_sentiment
FROM {{scored_posts}}
WHERE tweet_timestamp IS NOT NULL
GROUP BY post_hour
WINDOW baseline AS (ORDER BY post_hour
                    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
