-- Sessions that end after more than 30 minutes of silence.
WITH marked AS (
    SELECT *, ping_timestamp - INTERVAL 30 MINUTE
              > lag(ping_timestamp) OVER (PARTITION BY driver_id ORDER BY ping_timestamp) AS opens
    FROM {{clean_typed_pings}}
    WHERE ping_timestamp IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY driver_id ORDER BY ping_timestamp) AS number
    FROM marked
)
SELECT driver_id, min(ping_timestamp) AS session_start, max(ping_timestamp) AS session_end,
       count(*) AS pings, avg(speed_mph) AS avg_speed
FROM numbered
GROUP BY driver_id, number
