-- All posts with their score and label.
WITH documents AS (SELECT post_id AS id, * FROM posts)
SELECT * FROM {{scored_documents}}
