-- The landed pings that break a rule, with the names of the broken rules.
SELECT *, concat_ws(',',
                    IF(speed_mph BETWEEN 0 AND 120, NULL, 'speed_mph'),
                    IF(latitude BETWEEN 40 AND 42, NULL, 'latitude'),
                    IF(longitude BETWEEN -75 AND -72, NULL, 'longitude'),
                    IF(driver_id IS NOT NULL, NULL, 'driver_id')) AS broken_rules
FROM {{gps_flatten_view}}
WHERE broken_rules <> ''
