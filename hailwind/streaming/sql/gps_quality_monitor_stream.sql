-- The error rate per five minutes of arrival.
SELECT time_bucket(INTERVAL 5 MINUTE, kafka_ingest_time) AS window_start,
       count(*) AS total_pings, count(*) - count(broken_rules) AS clean_pings,
       count(broken_rules) AS anomalies, 100 * anomalies / total_pings AS error_rate_pct
FROM (SELECT * FROM {{gps_clean_rebuild}} UNION ALL BY NAME SELECT * FROM {{gps_reject_audit}})
GROUP BY window_start
