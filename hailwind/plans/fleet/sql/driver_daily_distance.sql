-- Legs of at most five minutes and 120 mph, summed per driver and day.
SELECT driver_id, ping_timestamp::DATE AS drive_date, count(*) AS legs,
       sum(jump_miles) AS miles, sum(gap_seconds) AS tracked_seconds
FROM {{driver_legs}}
WHERE gap_seconds > 0 AND gap_seconds <= 300 AND jump_miles / (gap_seconds / 3600) <= 120
GROUP BY ALL
