-- Fares beyond one and a half quartile ranges from their band's quartiles.
WITH judged AS (
    SELECT trip_id, distance_band, fare_amount,
           quantile_cont(fare_amount, 0.25) OVER (PARTITION BY distance_band) AS q1,
           quantile_cont(fare_amount, 0.75) OVER (PARTITION BY distance_band) AS q3
    FROM {{measured_trips}}
    WHERE is_valid
)
SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - fare_amount > 1e-6 THEN 'low'
               WHEN fare_amount - (q3 + 1.5 * (q3 - q1)) > 1e-6 THEN 'high' END AS side
FROM judged
WHERE side IS NOT NULL
