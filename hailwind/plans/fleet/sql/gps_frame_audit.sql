-- Keys and values by the state of their header.
WITH sides AS (
    SELECT 'key' AS side, hex(msg_key) AS digits, msg_time FROM gps_topic
    UNION ALL
    SELECT 'value', hex(msg_value), msg_time FROM gps_topic
)
SELECT side,
       CASE WHEN digits IS NULL THEN 'absent' WHEN length(digits) < 10 THEN 'too_short'
            WHEN digits[1:2] <> '00' THEN 'bad_magic' ELSE 'framed' END AS frame_status,
       CASE WHEN frame_status = 'framed' THEN ('0x' || digits[3:10])::BIGINT END AS schema_id,
       count(*) AS messages, coalesce(sum(length(digits) // 2), 0)::BIGINT AS total_bytes,
       min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM sides
GROUP BY ALL
