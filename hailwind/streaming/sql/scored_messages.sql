-- Every post message, parsed and scored.
WITH documents AS (SELECT [msg_partition, msg_offset] AS id, * FROM {{post_parse_messages}})
SELECT * EXCLUDE (is_malformed, rule_label) FROM {{scored_documents}}
