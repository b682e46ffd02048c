-- The five busiest routes out of each borough.
SELECT borough,
       row_number() OVER (PARTITION BY borough
                          ORDER BY count(*) DESC, pu_location_id, do_location_id)::INT
           AS route_rank,
       pu_location_id, do_location_id, count(*) AS trips,
       median(minutes) AS median_minutes, avg(fare_amount) AS avg_fare
FROM {{measured_trips}}
WHERE is_valid AND minutes > 0 AND borough IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY borough, pu_location_id, do_location_id
QUALIFY route_rank <= 5
