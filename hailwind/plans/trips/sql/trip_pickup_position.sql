-- Each trip's last ping in the five minutes up to its pickup.
SELECT trip_id, ping_id, latitude, longitude,
       date_diff('microsecond', ping_timestamp, tpep_pickup_datetime) / 1e6 AS age_seconds
FROM taxi_trips AS trips
LEFT JOIN {{tracked_pings}} AS tracked
       ON tracked.driver_id = trips.driver_id
      AND ping_timestamp BETWEEN tpep_pickup_datetime - INTERVAL 300 SECOND AND tpep_pickup_datetime
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY ping_timestamp DESC, ping_id DESC) = 1
