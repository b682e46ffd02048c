-- All trips with their derived measures and their pickup borough.
SELECT trips.*, borough,
       fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 AS is_valid,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS minutes,
       round_even(tip_amount / nullif(fare_amount, 0) * 100 * 100, 0) / 100 AS tip_percentage,
       CASE WHEN trip_distance >= 20 THEN 'very_long' WHEN trip_distance >= 5 THEN 'long'
            WHEN trip_distance >= 1 THEN 'medium' WHEN trip_distance < 1 THEN 'very short'
       END AS distance_band
FROM {{trips_without_nan}} AS trips LEFT JOIN taxi_zones ON pu_location_id = location_id
