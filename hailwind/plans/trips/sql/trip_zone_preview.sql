-- The first five trips from zones 1 and 2.
SELECT trip_id, tpep_pickup_datetime, pu_location_id, borough, fare_amount
FROM {{measured_trips}}
WHERE pu_location_id IN (1, 2)
ORDER BY trip_id
LIMIT 5
