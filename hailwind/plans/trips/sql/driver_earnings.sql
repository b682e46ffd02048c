-- Commission and earnings per driver and for the fleet.
SELECT grouping(driver_id) = 1 AS is_total, driver_id, count(*) AS rides,
       0.25 * coalesce(sum(fare_amount), 0) AS commission,
       0.75 * coalesce(sum(fare_amount), 0) AS earnings
FROM {{trips_without_nan}}
GROUP BY ROLLUP (driver_id)
