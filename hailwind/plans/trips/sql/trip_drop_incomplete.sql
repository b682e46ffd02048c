-- The trips without a missing value.
SELECT * FROM {{trips_without_nan}} WHERE COLUMNS(*) IS NOT NULL
