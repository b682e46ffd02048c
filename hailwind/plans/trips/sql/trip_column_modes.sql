-- All most frequent values of each measure.
SELECT column_name, value AS mode_value, count(*) AS frequency
FROM {{trip_values}}
WHERE value IS NOT NULL AND column_name NOT LIKE '%datetime'
GROUP BY column_name, value
QUALIFY frequency = max(frequency) OVER (PARTITION BY column_name)
