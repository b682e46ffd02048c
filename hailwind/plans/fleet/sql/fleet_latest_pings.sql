-- The 500 newest clean pings.
SELECT latitude AS lat, longitude AS lon, speed_mph, driver_id, ping_timestamp
FROM {{gps_clean_rebuild}}
ORDER BY ping_timestamp DESC NULLS FIRST, driver_id, lat, lon, speed_mph
LIMIT 500
