-- All trips of driver 1.
SELECT * FROM {{trips_without_nan}} WHERE driver_id = 1
