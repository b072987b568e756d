WITH judged AS (
    SELECT *,
        coalesce(pickup_longitude, 0) = 0 AND coalesce(pickup_latitude, 0) = 0 AS no_pickup,
        coalesce(dropoff_longitude, 0) = 0 AND coalesce(dropoff_latitude, 0) = 0 AS no_dropoff
    FROM $trips_typed
)
SELECT * EXCLUDE (no_pickup, no_dropoff),
    CASE WHEN NOT no_dropoff THEN 'pickup' WHEN NOT no_pickup THEN 'dropoff' ELSE 'both' END
        AS reason
FROM judged
WHERE no_pickup OR no_dropoff
