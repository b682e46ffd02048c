-- Runs of pings above 60 mph that are at most five minutes apart.
WITH marked AS (
    SELECT *, lag(speed_mph) OVER track > 60
              AND ping_timestamp <= lag(ping_timestamp) OVER track + INTERVAL 300 SECOND
              AS continues
    FROM {{tracked_pings}}
    WINDOW track AS (PARTITION BY driver_id ORDER BY ping_timestamp, ping_id)
), numbered AS (
    SELECT *, sum(IF(continues, 0, 1)) OVER (PARTITION BY driver_id
                                             ORDER BY ping_timestamp, ping_id) AS episode
    FROM marked
    WHERE speed_mph > 60
)
SELECT first(ping_id ORDER BY ping_timestamp, ping_id) AS first_ping_id, driver_id,
       min(ping_timestamp) AS started_at, max(ping_timestamp) AS ended_at,
       count(*) AS pings, max(speed_mph) AS top_speed
FROM numbered
GROUP BY driver_id, episode
