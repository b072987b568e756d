SELECT * EXCLUDE (estimated_minutes, straight_km, has_both_points, has_moved) REPLACE (
    coalesce(t.vendor_id, 1) AS vendor_id,
    coalesce(
        CASE WHEN (t.tpep_pickup_datetime <= t.tpep_dropoff_datetime) IS NOT TRUE
            THEN t.tpep_dropoff_datetime - to_minutes(estimated_minutes) END,
        t.tpep_pickup_datetime,
        TIMESTAMP '1900-01-01') AS tpep_pickup_datetime,
    coalesce(
        t.tpep_dropoff_datetime,
        t.tpep_pickup_datetime + to_minutes(estimated_minutes),
        TIMESTAMP '1900-01-01') AS tpep_dropoff_datetime,
    CASE WHEN t.trip_distance = 0 AND has_both_points AND has_moved THEN straight_km
        ELSE coalesce(t.trip_distance::DOUBLE, -1) END AS trip_distance,
    CASE WHEN t.passenger_count = 0 THEN $passenger_fill
        ELSE t.passenger_count END AS passenger_count)
FROM $trips_with_estimates t
