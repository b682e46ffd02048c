-- The trips with a positive fare.
SELECT * FROM {{trips_without_nan}} WHERE fare_amount > 0
