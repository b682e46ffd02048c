-- The hours of the day, ranked by their trips.
SELECT pickup_hour, count(*) AS trips,
       row_number() OVER (ORDER BY count(*) DESC, pickup_hour)::INT AS busy_rank
FROM {{measured_trips}}
WHERE pickup_hour IS NOT NULL
GROUP BY pickup_hour
