-- Each column's type and its filled and missing values.
WITH counts AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {{trips_without_nan}})
    ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled_count
), types AS (
    SELECT column_name, row_number() OVER ()::INT AS column_position,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE taxi_trips)
)
SELECT column_name, column_position, data_type, row_count, filled_count,
       row_count - filled_count AS missing_count,
       row_number() OVER (ORDER BY filled_count, column_position)::INT AS missing_rank
FROM types JOIN counts USING (column_name)
