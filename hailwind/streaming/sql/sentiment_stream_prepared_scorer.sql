-- Each message scores a quarter of the valence farthest from 0; the earliest word wins a tie.
WITH documents AS (SELECT [msg_partition, msg_offset] AS id, * FROM {{post_parse_messages}}),
peaks AS (
    SELECT id, first(valence ORDER BY abs(valence) DESC, place) AS valence
    FROM {{text_tokens}} JOIN sentiment_lexicon USING (term)
    WHERE term_kind = 'valence' AND valence IS NOT NULL
    GROUP BY id
)
SELECT msg_partition, msg_offset, coalesce(valence / 4, 0) AS sentiment_score
FROM documents LEFT JOIN peaks USING (id)
