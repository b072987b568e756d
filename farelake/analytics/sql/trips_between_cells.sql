-- The core trips with two good points, and the grid cells of these.
SELECT *,
    floor(pickup_longitude::DECIMAL(30, 15) * 100)::INT AS from_x,
    floor(pickup_latitude::DECIMAL(30, 15) * 100)::INT AS from_y,
    floor(dropoff_longitude::DECIMAL(30, 15) * 100)::INT AS to_x,
    floor(dropoff_latitude::DECIMAL(30, 15) * 100)::INT AS to_y
FROM core_trips
WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
    AND dropoff_longitude <> 0 AND dropoff_latitude <> 0
