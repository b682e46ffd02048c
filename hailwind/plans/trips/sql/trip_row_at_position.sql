-- The first two, the middle and the last trip in order of pickup.
SELECT row_number() OVER (ORDER BY tpep_pickup_datetime NULLS LAST, trip_id) - 1 AS row_position,
       trip_id, tpep_pickup_datetime, fare_amount
FROM {{trips_without_nan}}
QUALIFY row_position IN (0, 1, count(*) OVER () // 2, count(*) OVER () - 1)
