WITH flows AS (
    SELECT from_x, from_y, to_x, to_y, count(*) AS trips,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM $trips_between_cells
    GROUP BY ALL
)
SELECT f.*, f.trips / sum(f.trips) OVER (PARTITION BY f.from_x, f.from_y) AS origin_share,
    coalesce(back.trips, 0) AS reverse_trips
FROM flows f
LEFT JOIN flows back ON back.from_x = f.to_x AND back.from_y = f.to_y
    AND back.to_x = f.from_x AND back.to_y = f.from_y
