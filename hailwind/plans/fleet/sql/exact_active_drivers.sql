-- The true numbers of different drivers per hour, per day and overall.
SELECT grain,
       CASE WHEN grain <> 'all' THEN date_trunc(grain, ping_timestamp) END AS period_start,
       count(*) AS pings, count(DISTINCT driver_id) AS active_drivers
FROM {{clean_typed_pings}}, unnest(['hour', 'day', 'all']) AS grains(grain)
WHERE ping_timestamp IS NOT NULL
GROUP BY ALL
