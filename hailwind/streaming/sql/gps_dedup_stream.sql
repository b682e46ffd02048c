-- Every reading once.
SELECT DISTINCT driver_id, ping_timestamp,
       IF(isnan(latitude), NULL, latitude) AS latitude,
       IF(isnan(longitude), NULL, longitude) AS longitude,
       IF(isnan(speed_mph), NULL, speed_mph) AS speed_mph
FROM gps_pings
