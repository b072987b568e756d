WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, tpep_pickup_datetime)
        - unnest([INTERVAL 0 MINUTE, INTERVAL 30 MINUTE]) AS window_start
    FROM core_trips
    WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
        AND tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
)
SELECT window_start,
    floor(pickup_longitude::DECIMAL(30, 15) * 100)::INT AS cell_x,
    floor(pickup_latitude::DECIMAL(30, 15) * 100)::INT AS cell_y,
    count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM placed
GROUP BY ALL
