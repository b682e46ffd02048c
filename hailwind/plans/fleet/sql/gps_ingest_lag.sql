-- The delay from device to topic, per hour of arrival.
WITH lags AS (
    SELECT DISTINCT ping_id, date_trunc('hour', kafka_ingest_time) AS ingest_hour,
           date_diff('microsecond', ping_timestamp, kafka_ingest_time) / 1e6 AS lag
    FROM gps_pings
)
SELECT ingest_hour, count(*) AS pings, count(*) FILTER (lag >= 1) AS slow_pings,
       quantile_cont(lag, 0.5) AS p50_lag, quantile_cont(lag, 0.95) AS p95_lag, max(lag) AS max_lag
FROM lags
WHERE lag IS NOT NULL
GROUP BY ALL
