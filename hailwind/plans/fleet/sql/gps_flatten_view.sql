-- The raw pings in six typed columns; anything unreadable is null.
WITH texts AS (
    SELECT record_content ->> '$.driver_id' AS driver_id,
           record_content ->> '$.latitude' AS latitude,
           record_content ->> '$.longitude' AS longitude,
           record_content ->> '$.speed_mph' AS speed_mph,
           record_content ->> '$.timestamp' AS time_text,
           record_metadata -> '$.CreateTime' AS created
    FROM raw_gps
), numbers AS (
    SELECT nullif(regexp_extract(COLUMNS('driver_id|latitude|longitude|speed_mph'),
                                 '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS '\0',
           utc_time, created
    FROM {{texts_with_utc_time}}
)
SELECT CASE WHEN driver_id::DOUBLE % 1 = 0 THEN TRY_CAST(driver_id AS BIGINT) END AS driver_id,
       latitude::DOUBLE AS latitude,
       longitude::DOUBLE AS longitude,
       speed_mph::DOUBLE AS speed_mph,
       utc_time AS ping_timestamp,
       CASE WHEN json_type(created) IN ('BIGINT', 'UBIGINT')
            THEN epoch_ms(created::BIGINT) END AS kafka_ingest_time
FROM numbers
