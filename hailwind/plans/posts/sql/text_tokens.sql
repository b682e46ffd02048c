-- One row per word of each id and tweet_text in the including statement's "documents".
SELECT id, tweet_text, unnest(tokens) AS token, lower(token) AS term,
       generate_subscripts(tokens, 1) AS place
FROM (
    SELECT *, list_filter(
        list_transform(regexp_split_to_array(tweet_text, '[[:space:]]+'),
                       lambda piece: regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
        lambda piece: piece <> '') AS tokens
    FROM documents
)
