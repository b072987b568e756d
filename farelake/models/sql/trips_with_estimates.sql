-- Typed trips with the duration and the distance that the repair rules would estimate.
SELECT *,
    round(round(trip_distance / 12, 6)::DECIMAL(18, 6) * 60)::BIGINT AS estimated_minutes,
    12742 * asin(sqrt(least(1, abs(
        sin(radians(dropoff_latitude::DOUBLE - pickup_latitude::DOUBLE) / 2) ** 2
        + sin(radians(dropoff_longitude::DOUBLE - pickup_longitude::DOUBLE) / 2) ** 2
            * cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude)))))) AS straight_km,
    pickup_longitude <> 0 AND pickup_latitude <> 0
        AND dropoff_longitude <> 0 AND dropoff_latitude <> 0 AS has_both_points,
    pickup_longitude <> dropoff_longitude AND pickup_latitude <> dropoff_latitude AS has_moved
FROM $trips_typed
