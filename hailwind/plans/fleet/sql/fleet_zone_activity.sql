-- Pings, drivers and speed per zone and hour of the day.
WITH placed AS (
    SELECT *, (SELECT min(location_id) FROM taxi_zones
               WHERE min_lat <= latitude AND latitude < max_lat
                 AND min_lon <= longitude AND longitude < max_lon
                 AND NOT isnan(max_lat) AND NOT isnan(max_lon)) AS location_id
    FROM {{tracked_pings}}
)
SELECT location_id, hour(ping_timestamp)::INT AS ping_hour, borough, count(*) AS pings,
       count(DISTINCT driver_id) AS drivers, avg(speed_mph) AS avg_speed
FROM placed LEFT JOIN taxi_zones USING (location_id)
GROUP BY ALL
