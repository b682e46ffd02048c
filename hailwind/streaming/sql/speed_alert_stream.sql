-- Sliding five-minute windows with at least three pings above 60 mph.
SELECT driver_id, date_trunc('minute', ping_timestamp) - to_minutes(back) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS fast_pings, max(speed_mph) AS top_speed
FROM {{tracked_pings}}, range(5) AS minutes(back)
WHERE speed_mph > 60
GROUP BY driver_id, window_start
HAVING count(*) >= 3
