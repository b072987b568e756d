WITH routes AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, location_id,
        pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
        count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM $trips_with_ids
    WHERE location_id IS NOT NULL AND tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
    GROUP BY ALL
)
SELECT pickup_month,
    row_number() OVER (
        PARTITION BY pickup_month ORDER BY trips DESC, revenue DESC, location_id)::INT
        AS route_rank,
    * EXCLUDE (pickup_month)
FROM routes
QUALIFY route_rank <= 10
