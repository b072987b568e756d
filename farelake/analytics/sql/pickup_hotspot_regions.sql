WITH RECURSIVE cells AS (
    SELECT floor(pickup_longitude::DECIMAL(30, 15) * 500)::INT AS cell_x,
        floor(pickup_latitude::DECIMAL(30, 15) * 500)::INT AS cell_y, count(*) AS trips
    FROM core_trips
    WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
    GROUP BY ALL
), busy AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY cell_x, cell_y) AS n
    FROM cells
    WHERE trips >= 2 AND trips * 5000 >= (SELECT sum(trips) FROM cells)
), touching AS MATERIALIZED (
    SELECT a.n AS here, b.n AS there
    FROM busy a JOIN busy b ON b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
        AND b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
), reached (n, other) AS (
    FROM touching
    UNION
    SELECT n, there FROM reached JOIN touching ON here = other
), regions AS (
    SELECT n, min(other) AS region FROM reached GROUP BY n
)
SELECT c.cell_x, c.cell_y, c.trips, r.cell_x AS region_x, r.cell_y AS region_y,
    count(*) OVER (PARTITION BY region) AS region_cells,
    sum(c.trips) OVER (PARTITION BY region)::BIGINT AS region_trips
FROM regions JOIN busy c ON c.n = regions.n JOIN busy r ON r.n = region
