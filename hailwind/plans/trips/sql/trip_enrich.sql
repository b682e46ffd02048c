-- Duration, tip percentage and speed of every trip.
SELECT trip_id, minutes AS trip_duration_min, tip_percentage,
       trip_distance / (nullif(minutes, 0) / 60) AS speed_mph
FROM {{measured_trips}}
