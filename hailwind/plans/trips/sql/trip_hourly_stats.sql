-- Fares, revenue and tipping per hour of the day.
SELECT pickup_hour, count(fare_amount) AS trip_count,
       round_even(avg(fare_amount) * 100, 0) / 100 AS avg_fare,
       round_even(coalesce(sum(total_amount), 0) * 100, 0) / 100 AS total_revenue,
       round_even(avg(tip_percentage) * 100, 0) / 100 AS avg_tip_pct
FROM {{measured_trips}}
WHERE pickup_hour IS NOT NULL
GROUP BY pickup_hour
ORDER BY pickup_hour
