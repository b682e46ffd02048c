-- Valid trips per day and borough.
SELECT tpep_pickup_datetime::DATE AS pickup_date, borough, count(*) AS trips,
       sum(trip_distance) AS total_miles, avg(fare_amount) AS avg_fare,
       coalesce(sum(total_amount), 0) AS revenue
FROM {{measured_trips}}
WHERE is_valid AND tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
