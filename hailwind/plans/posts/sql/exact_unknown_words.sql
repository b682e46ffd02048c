-- The true count of every word that the word list lacks.
WITH documents AS (SELECT post_id AS id, * FROM posts)
SELECT term, count(*) AS uses
FROM {{text_tokens}} ANTI JOIN sentiment_lexicon USING (term)
GROUP BY term
