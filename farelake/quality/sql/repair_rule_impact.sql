WITH judged AS (
    SELECT vendor_id,
        (tpep_pickup_datetime <= tpep_dropoff_datetime) IS NOT TRUE
            AND tpep_dropoff_datetime IS NOT NULL AND trip_distance IS NOT NULL AS new_pickup,
        tpep_pickup_datetime IS NULL AND NOT new_pickup AS no_pickup,
        tpep_dropoff_datetime IS NULL
            AND tpep_pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL AS new_dropoff,
        tpep_dropoff_datetime IS NULL AND NOT new_dropoff AS no_dropoff,
        trip_distance = 0 AND has_both_points AND has_moved AS new_distance,
        trip_distance IS NULL AS no_distance,
        passenger_count = 0 AS no_passengers
    FROM $trips_with_estimates
)
SELECT vendor_id, count(*) AS trips,
    count(*) FILTER (new_pickup) AS pickup_estimated,
    count(*) FILTER (no_pickup) AS pickup_placeholder,
    count(*) FILTER (new_dropoff) AS dropoff_estimated,
    count(*) FILTER (no_dropoff) AS dropoff_placeholder,
    count(*) FILTER (new_distance) AS distance_computed,
    count(*) FILTER (no_distance) AS distance_unknown,
    count(*) FILTER (no_passengers) AS passengers_filled,
    count(*) FILTER (vendor_id IS NULL OR new_pickup OR no_pickup OR new_dropoff OR no_dropoff
        OR new_distance OR no_distance OR no_passengers) AS any_repair
FROM judged
GROUP BY ALL
