-- One row per trip and number or time column; times are seconds since 1970.
SELECT column_name, value
FROM (
    SELECT epoch_us(tpep_pickup_datetime) / 1e6 AS tpep_pickup_datetime,
           epoch_us(tpep_dropoff_datetime) / 1e6 AS tpep_dropoff_datetime,
           passenger_count::DOUBLE AS passenger_count,
           trip_distance, fare_amount, tip_amount, total_amount
    FROM {{trips_without_nan}}
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
