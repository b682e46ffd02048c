-- An account is shared if it has at least 20 jumps that make up at least a tenth of its legs.
SELECT driver_id, count(*) FILTER (gap_seconds <= 300) AS legs,
       count(*) FILTER (gap_seconds <= 300 AND jump_miles / (greatest(gap_seconds, 5) / 3600) > 120)
           AS jumps,
       IF(legs = 0, 0, jumps / legs) AS jump_share,
       jumps >= 20 AND jump_share >= 0.1 AS is_shared
FROM {{driver_legs}}
GROUP BY driver_id
