-- Every trip's place by falling total amount.
SELECT trip_id, row_number() OVER (ORDER BY total_amount DESC NULLS LAST, trip_id) AS sort_position,
       total_amount
FROM {{trips_without_nan}}
