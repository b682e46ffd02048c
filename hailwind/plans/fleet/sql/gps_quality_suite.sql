-- Violations per rule; a null violates no range.
WITH counts AS (
    SELECT count(*) AS element_count,
           count(*) FILTER (speed_mph NOT BETWEEN 0 AND 120) AS speed_mph,
           count(*) FILTER (latitude NOT BETWEEN 40 AND 42) AS latitude,
           count(*) FILTER (longitude NOT BETWEEN -75 AND -72) AS longitude,
           count(*) FILTER (driver_id IS NULL) AS driver_id
    FROM {{gps_flatten_view}}
)
SELECT column_name, IF(column_name = 'driver_id', 'not_null', 'between') AS expectation,
       element_count, unexpected_count, unexpected_count = 0 AS success,
       max(unexpected_count) OVER () = 0 AS suite_success
FROM counts
UNPIVOT (unexpected_count FOR column_name IN (speed_mph, latitude, longitude, driver_id))
