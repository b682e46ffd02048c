-- The filled values of each column per hour of the day.
SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(COLUMNS(*)) AS 'n_\0'
FROM {{trips_without_nan}}
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY pickup_hour
