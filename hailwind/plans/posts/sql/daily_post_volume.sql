-- Posts, different users and characters per day.
SELECT tweet_timestamp::DATE AS post_date, count(*) AS post_count,
       count(DISTINCT user_name) AS user_count,
       coalesce(sum(length(tweet_text)), 0)::BIGINT AS text_chars
FROM posts
GROUP BY post_date
