-- Every post message in typed columns.
WITH payloads AS (
    SELECT msg_partition, msg_offset, try(decode(msg_value)) AS payload,
           CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS post
    FROM post_topic
), texts AS (
    SELECT *, post ->> '$.timestamp' AS time_text FROM payloads
)
SELECT msg_partition, msg_offset, post ->> '$.user' AS user_name, post ->> '$.text' AS tweet_text,
       post ->> '$.location' AS location, utc_time AS tweet_timestamp, post IS NULL AS is_malformed
FROM {{texts_with_utc_time}}
