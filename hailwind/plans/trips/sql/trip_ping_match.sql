-- Each trip's pings from pickup up to dropoff.
SELECT trip_id, count(ping_id) AS pings, count(*) FILTER (speed_mph > 60) AS speeding_pings,
       avg(speed_mph) AS avg_speed
FROM taxi_trips AS trips
LEFT JOIN {{tracked_pings}} AS tracked
       ON tracked.driver_id = trips.driver_id
      AND ping_timestamp >= tpep_pickup_datetime AND ping_timestamp < tpep_dropoff_datetime
GROUP BY trip_id
