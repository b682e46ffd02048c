-- Each driver's faults by kind.
WITH judged AS (
    SELECT DISTINCT *, ping_id NOT IN (SELECT ping_id FROM {{clean_typed_pings}}) AS is_rejected
    FROM gps_pings
)
SELECT driver_id, count(*) AS pings, count(*) FILTER (is_rejected) AS rejected,
       count(*) FILTER (latitude = 0 AND longitude = 0) AS at_origin,
       count(*) FILTER (speed_mph > 120 AND NOT isnan(speed_mph)) AS too_fast,
       count(*) FILTER (speed_mph < 0) AS negative_speed,
       count(*) FILTER (coalesce(isnan(latitude) OR isnan(longitude) OR isnan(speed_mph), true))
           AS missing_reading,
       rejected / pings AS error_rate,
       max(ping_timestamp) FILTER (is_rejected) AS last_failure
FROM judged
GROUP BY driver_id
