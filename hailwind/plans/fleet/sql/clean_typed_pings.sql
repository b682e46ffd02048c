-- The typed pings that pass all four rules, repeated rows included.
SELECT *
FROM gps_pings
WHERE driver_id IS NOT NULL AND speed_mph >= 0 AND speed_mph <= 120
  AND latitude >= 40 AND latitude <= 42 AND longitude >= -75 AND longitude <= -72
  -- DuckDB drops comparisons that the file statistics seem to settle, and those leave out NaN.
  AND NOT isnan(speed_mph) AND NOT isnan(latitude) AND NOT isnan(longitude)
