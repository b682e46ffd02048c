-- Posts by label and their mean score per town and day.
SELECT nullif(lower(trim(user_location, ' ')), '') AS town, tweet_timestamp::DATE AS post_date,
       count(*) AS post_count,
       count(*) FILTER (rule_label = 'positive') AS positive_posts,
       count(*) FILTER (rule_label = 'neutral') AS neutral_posts,
       count(*) FILTER (rule_label = 'negative') AS negative_posts,
       avg(sentiment_score) AS avg_sentiment
FROM {{scored_posts}}
GROUP BY ALL
