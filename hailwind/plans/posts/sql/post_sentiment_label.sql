-- Every post's score and its label.
SELECT post_id, sentiment_score, rule_label AS sentiment_label FROM {{scored_posts}}
