-- The trips that were recorded under more than one id, and what the extra records add to revenue.
SELECT min(trip_id) AS trip_id, driver_id, tpep_pickup_datetime, count(*) AS records,
       (count(*) - 1) * coalesce(total_amount, 0) AS excess_revenue
FROM {{trips_without_nan}}
WHERE driver_id IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
GROUP BY driver_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         pu_location_id, do_location_id, payment_type, fare_amount, tip_amount, total_amount
HAVING records > 1
