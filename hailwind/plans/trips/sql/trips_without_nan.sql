-- All trips, with NaN as null.
SELECT * REPLACE (IF(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
                  IF(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
                  IF(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
                  IF(isnan(total_amount), NULL, total_amount) AS total_amount)
FROM taxi_trips
