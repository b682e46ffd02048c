-- The landed pings that pass all four rules.
SELECT *
FROM {{gps_flatten_view}}
WHERE driver_id IS NOT NULL AND speed_mph >= 0 AND speed_mph <= 120
  AND latitude >= 40 AND latitude <= 42 AND longitude >= -75 AND longitude <= -72
