-- The order fields of every delivered record.
SELECT feed_id, page_no, record_no,
       TRY_CAST(regexp_extract(record -> '$.order_id', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS order_id,
       TRY_CAST(regexp_extract(record -> '$.driver_id', '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS driver_id,
       IF(json_type(record, '$.status') = 'VARCHAR', record ->> '$.status', NULL) AS status,
       IF(json_type(record, '$.fare_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          record ->> '$.fare_amount', NULL)::DOUBLE AS fare_amount,
       IF(json_type(record, '$.updated_at') = 'VARCHAR', record ->> '$.updated_at', NULL)
           AS updated_at
FROM {{delivered_records}}
