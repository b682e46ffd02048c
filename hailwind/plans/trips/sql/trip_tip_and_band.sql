-- Distance band and guarded tip percentage of every trip.
SELECT trip_id, distance_band, IF(fare_amount <= 0, 0, tip_percentage) AS guarded_tip_pct
FROM {{measured_trips}}
