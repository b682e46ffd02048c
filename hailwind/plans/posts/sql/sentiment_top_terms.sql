-- Each day's ten most used positive and negative terms.
WITH documents AS (SELECT post_id AS id, * FROM posts WHERE tweet_timestamp IS NOT NULL),
counted AS (
    SELECT tweet_timestamp::DATE AS post_date, IF(valence > 0, 'positive', 'negative') AS polarity,
           term, count(DISTINCT id) AS post_count
    FROM {{text_tokens}} JOIN sentiment_lexicon USING (term) JOIN documents USING (id)
    WHERE term_kind = 'valence' AND valence <> 0
    GROUP BY ALL
)
SELECT post_date, polarity,
       row_number() OVER (PARTITION BY post_date, polarity
                          ORDER BY post_count DESC, term)::INT AS term_rank,
       term, post_count
FROM counted
QUALIFY term_rank <= 10
