-- Readers' verdicts against the labels of the scores.
SELECT human_label, rule_label, count(*) AS post_count,
       count(*) / sum(count(*)) OVER (PARTITION BY human_label) AS share_of_label
FROM {{scored_posts}} JOIN post_labels USING (post_id)
WHERE human_label IN ('positive', 'neutral', 'negative')
GROUP BY human_label, rule_label
