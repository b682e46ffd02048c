-- The size of the load and where it has gaps.
SELECT max(row_count) AS row_count, count(*)::INT AS column_count,
       max(row_count) >= 1000 AS enough_rows,
       max(row_count) - (SELECT count(*) FROM {{trip_drop_incomplete}}) AS incomplete_rows,
       arg_min(column_name, column_position) FILTER (missing_count > 0) AS first_incomplete_column
FROM {{trip_table_profile}}
