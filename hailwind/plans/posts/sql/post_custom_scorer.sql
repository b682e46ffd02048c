-- The balance of smiles and frowns in every post.
SELECT post_id, coalesce((smiles - frowns) / (smiles + frowns + 1), 0) AS custom_score
FROM (SELECT post_id, len(string_split(tweet_text, ':)')) - 1 AS smiles,
             len(string_split(tweet_text, ':(')) - 1 AS frowns
      FROM posts)
