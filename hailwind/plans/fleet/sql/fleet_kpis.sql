-- The dashboard's headline figures.
SELECT total_pings, clean_pings, total_pings - clean_pings AS anomalies,
       IF(total_pings = 0, 0, round_even(100 * anomalies / total_pings * 10, 0) / 10)
           AS error_rate_pct
FROM (SELECT (SELECT count(*) FROM raw_gps) AS total_pings,
             (SELECT count(*) FROM {{gps_clean_rebuild}}) AS clean_pings)
