-- Each driver's last clean ping.
SELECT driver_id, ping_id, latitude, longitude, speed_mph, ping_timestamp
FROM {{tracked_pings}}
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY ping_timestamp DESC, ping_id DESC) = 1
