-- Volume, offset gaps and split keys per partition of both topics.
WITH messages AS (
    SELECT *,
           msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY source_table, msg_partition
                                                  ORDER BY msg_offset) AS gap,
           count(DISTINCT msg_partition) OVER (PARTITION BY source_table, msg_key) AS homes
    FROM (SELECT 'gps_topic' AS source_table, * FROM gps_topic
          UNION ALL SELECT 'post_topic', * FROM post_topic)
)
SELECT source_table, msg_partition, count(*) AS messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(gap), 0)::BIGINT AS missing_offsets, coalesce(max(gap), 0) AS largest_gap,
       count(DISTINCT msg_key) AS key_count,
       count(DISTINCT msg_key) FILTER (homes > 1) AS split_keys
FROM messages
GROUP BY ALL
