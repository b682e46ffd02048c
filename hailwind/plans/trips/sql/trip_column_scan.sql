-- Four columns of all trips, and of the first thousand.
SELECT max_rows, trip_id, fare_amount, tip_amount, trip_distance
FROM {{trips_without_nan}}, unnest([0, 1000]) AS limits(max_rows)
QUALIFY max_rows = 0 OR row_number() OVER (PARTITION BY max_rows ORDER BY trip_id) <= max_rows
