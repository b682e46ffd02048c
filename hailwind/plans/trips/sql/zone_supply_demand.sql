-- Pickups, and drivers by their last ping, per zone and quarter hour.
WITH rides AS (SELECT * FROM {{trip_valid_filter}} WHERE tpep_pickup_datetime IS NOT NULL),
last_pings AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ping_timestamp) AS slot_start FROM {{tracked_pings}}
    QUALIFY row_number() OVER (PARTITION BY driver_id, slot_start
                               ORDER BY ping_timestamp DESC, ping_id DESC) = 1
), entries AS (
    SELECT (SELECT min(location_id) FROM taxi_zones
            WHERE min_lat <= latitude AND latitude < max_lat
              AND min_lon <= longitude AND longitude < max_lon
              AND NOT isnan(max_lat) AND NOT isnan(max_lon)) AS location_id,
           slot_start,
           IF(EXISTS (FROM rides WHERE rides.driver_id = last_pings.driver_id
                                   AND tpep_pickup_datetime <= ping_timestamp
                                   AND tpep_dropoff_datetime > ping_timestamp),
              'busy', 'free') AS kind
    FROM last_pings
    UNION ALL
    SELECT location_id, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime), 'pickup'
    FROM rides LEFT JOIN taxi_zones ON pu_location_id = location_id
)
SELECT location_id, slot_start, count(*) FILTER (kind = 'pickup') AS pickups,
       count(*) FILTER (kind = 'free') AS free_drivers,
       count(*) FILTER (kind = 'busy') AS busy_drivers,
       pickups / nullif(free_drivers, 0) AS pickups_per_free_driver
FROM entries
GROUP BY location_id, slot_start
