-- Each tracked ping with the time and the great-circle distance since its driver's ping before.
SELECT ping_id, driver_id, lag(ping_id) OVER track AS previous_ping_id, ping_timestamp,
       date_diff('microsecond', lag(ping_timestamp) OVER track, ping_timestamp) / 1e6
           AS gap_seconds,
       2 * 3958.8 * asin(sqrt(
           pow(sin(radians(latitude - lag(latitude) OVER track) / 2), 2)
           + cos(radians(latitude)) * cos(radians(lag(latitude) OVER track))
             * pow(sin(radians(longitude - lag(longitude) OVER track) / 2), 2))) AS jump_miles
FROM {{tracked_pings}}
WINDOW track AS (PARTITION BY driver_id ORDER BY ping_timestamp, ping_id)
