-- Per required field, the records in which it is fine, absent, null or of the wrong type.
WITH checked AS (
    SELECT record_no, field_name, record_content -> ('$.' || field_name) AS content,
           json_type(record_content, '$.' || field_name) AS kind,
           CASE WHEN kind IS NULL THEN 'absent'
                WHEN kind = 'NULL' THEN 'null'
                WHEN field_name = 'timestamp' THEN IF(kind = 'VARCHAR', 'ok', 'wrong_type')
                WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
                WHEN field_name <> 'driver_id' THEN 'ok'
                WHEN TRY_CAST(content AS INT) = content::DOUBLE THEN 'ok'
                ELSE 'wrong_type' END AS status
    FROM (SELECT row_number() OVER () AS record_no, record_content FROM raw_gps),
         unnest(['driver_id', 'latitude', 'longitude', 'speed_mph', 'timestamp']) AS f(field_name)
)
SELECT field_name,
       count(*) FILTER (status = 'ok') AS ok_count,
       count(*) FILTER (status = 'absent') AS absent_count,
       count(*) FILTER (status = 'null') AS null_count,
       count(*) FILTER (status = 'wrong_type') AS wrong_type_count,
       (SELECT count(DISTINCT record_no) FROM checked WHERE status <> 'ok') AS failing_records
FROM checked
GROUP BY field_name
