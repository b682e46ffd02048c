-- The inferred type and the fill counts of every top-level field.
WITH records AS (SELECT record FROM {{delivered_records}}),
kinds AS (
    SELECT field.key AS field_name,
           CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN IF(field.value::DOUBLE % 1 = 0, 'integer', 'number')
                WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type <> 'NULL' THEN lower(field.type) END AS kind
    FROM records, json_each(record) AS field
    WHERE json_type(record) = 'OBJECT'
)
SELECT field_name,
       CASE WHEN count(kind) = 0 THEN 'unknown'
            WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('integer', 'number')) THEN 'number'
            ELSE 'mixed' END AS inferred_type,
       count(kind) AS filled_count, count(*) - count(kind) AS null_count,
       (SELECT count(*) FROM records) - count(*) AS absent_count
FROM kinds
GROUP BY field_name
