-- Every post's score.
SELECT post_id, sentiment_score FROM {{scored_posts}}
