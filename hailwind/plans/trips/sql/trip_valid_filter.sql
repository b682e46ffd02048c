-- The trips with a positive fare, distance and passenger count.
SELECT * FROM {{trips_without_nan}}
WHERE fare_amount > 0 AND trip_distance > 0 AND passenger_count > 0
