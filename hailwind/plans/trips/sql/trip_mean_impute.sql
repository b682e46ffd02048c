-- Four measures, with gaps filled by their own means.
SELECT trip_id,
       coalesce(passenger_count, avg(passenger_count) OVER ()) AS passenger_count,
       coalesce(trip_distance, avg(trip_distance) OVER ()) AS trip_distance,
       coalesce(fare_amount, avg(fare_amount) OVER ()) AS fare_amount,
       coalesce(tip_amount, avg(tip_amount) OVER ()) AS tip_amount
FROM {{trips_without_nan}}
