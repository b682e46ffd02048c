-- Each session's trips, cut to the session; a trip adds what it reaches beyond those before it.
WITH sessions AS (SELECT driver_id, session_start, session_end FROM {{driver_sessions_stream}}),
cut AS (
    SELECT driver_id, session_start, trip_id,
           greatest(tpep_pickup_datetime, session_start) AS begins,
           least(tpep_dropoff_datetime, session_end) AS ends
    FROM sessions JOIN taxi_trips USING (driver_id)
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND ends > begins
), added AS (
    SELECT *, greatest(0, epoch_us(ends) - epoch_us(greatest(begins, max(ends) OVER earlier)))
                  AS micros
    FROM cut
    WINDOW earlier AS (PARTITION BY driver_id, session_start ORDER BY begins, trip_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT driver_id, session_start, session_end,
       (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS session_seconds,
       count(trip_id) AS trips, coalesce(sum(micros), 0) / 1e6 AS busy_seconds,
       busy_seconds / nullif(session_seconds, 0) AS utilization
FROM sessions LEFT JOIN added USING (driver_id, session_start)
GROUP BY driver_id, session_start, session_end
