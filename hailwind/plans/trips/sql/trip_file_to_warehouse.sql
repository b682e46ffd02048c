-- Every trip's outcome, and the measures of those that are loaded.
WITH judged AS (
    SELECT trip_id, tpep_pickup_datetime::DATE AS pickup_date,
           CASE WHEN trip_id > min(trip_id) OVER same_values THEN 'double'
                WHEN fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0 THEN 'loaded'
                ELSE 'invalid' END AS outcome
    FROM {{trips_without_nan}}
    WINDOW same_values AS (
        PARTITION BY driver_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
                     trip_distance, pu_location_id, do_location_id, payment_type, fare_amount,
                     tip_amount, total_amount)
), measured AS (
    SELECT trip_id, 'loaded' AS outcome, borough, distance_band, trip_duration_min, tip_percentage,
           speed_mph
    FROM {{trip_enrich}} JOIN {{trip_tip_and_band}} USING (trip_id)
    JOIN {{trip_borough_join}} USING (trip_id)
)
SELECT trip_id, outcome, pickup_date, borough, distance_band, trip_duration_min, tip_percentage,
       speed_mph, count(*) OVER () >= 1000 AS enough_rows
FROM judged LEFT JOIN measured USING (trip_id, outcome)
