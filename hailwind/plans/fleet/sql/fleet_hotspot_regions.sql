-- Busy map cells, each with the lowest busy cell that it can reach through its neighbours.
WITH RECURSIVE busy AS (
    SELECT floor(latitude * 500)::INT AS cell_y, floor(longitude * 500)::INT AS cell_x,
           count(DISTINCT ping_id) AS pings
    FROM {{clean_typed_pings}}
    GROUP BY cell_y, cell_x
    QUALIFY pings * count(*) OVER () >= 1.5 * sum(pings) OVER ()
), neighbours AS (
    SELECT cell_y + dy AS cell_y, cell_x + dx AS cell_x, cell_y AS next_y, cell_x AS next_x
    FROM busy, range(-1, 2) AS ys(dy), range(-1, 2) AS xs(dx)
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM busy
    UNION
    SELECT next_y, next_x, origin FROM reached JOIN neighbours USING (cell_y, cell_x)
    WHERE origin < [next_y, next_x]
), regions AS (
    SELECT cell_y, cell_x, min(origin) AS region FROM reached GROUP BY ALL
)
SELECT cell_y, cell_x, pings, region[1] AS region_y, region[2] AS region_x,
       count(*) OVER (PARTITION BY region) AS region_cells,
       sum(pings) OVER (PARTITION BY region)::BIGINT AS region_pings
FROM busy JOIN regions USING (cell_y, cell_x)
