-- The including statement's "documents", each with the sentiment_score of its tweet_text.
WITH tokens AS (
    SELECT *,
           CASE term_kind WHEN 'booster' THEN 1 WHEN 'dampener' THEN -1 ELSE 0 END AS degree,
           regexp_matches(token, '\p{Lu}') AND NOT regexp_matches(token, '\p{Ll}')
               AND regexp_matches(tweet_text, '\p{Ll}') AS is_shouted
    FROM {{text_tokens}} LEFT JOIN sentiment_lexicon USING (term)
), weighted AS (
    SELECT id, term_kind,
           min(place) FILTER (term = 'but') OVER (PARTITION BY id) AS but_place,
           (valence + sign(valence) * (IF(is_shouted, 0.733, 0)
                                       + 0.293 * (lag(degree, 1, 0) OVER reading
                                                  + 0.95 * lag(degree, 2, 0) OVER reading
                                                  + 0.9 * lag(degree, 3, 0) OVER reading)))
           * pow(-0.74, count(*) FILTER (term_kind = 'negation')
                        OVER (reading ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
           * CASE WHEN place < but_place THEN 0.5 WHEN place > but_place THEN 1.5 ELSE 1 END
               AS value
    FROM tokens
    WINDOW reading AS (PARTITION BY id ORDER BY place)
), summed AS (
    SELECT documents.*,
           IF(abs(total) >= 1e-9,
              total + sign(total) * 0.292 * least(4, len(string_split(tweet_text, '!')) - 1),
              0) AS strength
    FROM documents
    LEFT JOIN (SELECT id, sum(value) AS total FROM weighted WHERE term_kind = 'valence' GROUP BY id)
        USING (id)
)
SELECT * EXCLUDE (id, strength),
       round(strength / sqrt(strength * strength + 15), 4) AS sentiment_score,
       CASE WHEN sentiment_score >= 0.05 THEN 'positive'
            WHEN sentiment_score <= -0.05 THEN 'negative' ELSE 'neutral' END AS rule_label
FROM summed
