-- Revenue and tipping per borough and band, per borough, and in total.
SELECT CASE grouping(borough, distance_band) WHEN 0 THEN 'band' WHEN 1 THEN 'borough' ELSE 'all'
       END AS grain,
       borough, distance_band, count(*) AS trips, coalesce(sum(total_amount), 0) AS revenue,
       avg(fare_amount) AS avg_fare, coalesce(sum(tip_amount), 0) / sum(fare_amount) AS tip_share
FROM {{measured_trips}}
WHERE is_valid
GROUP BY ROLLUP (borough, distance_band)
HAVING count(*) > 0
