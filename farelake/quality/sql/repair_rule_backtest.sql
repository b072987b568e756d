WITH timed AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
    FROM $trips_with_estimates
)
SELECT least(floor(trip_distance), 20)::INT AS mile_band,
    count(*) AS trips,
    avg(abs(estimated_minutes - minutes)) AS mean_abs_error,
    count(*) FILTER (estimated_minutes < minutes) AS too_short,
    list_sort(list(straight_km / trip_distance))[(count(*) + 1) // 2] AS median_distance_ratio
FROM timed
WHERE trip_distance > 0 AND minutes BETWEEN 1 AND 180 AND has_both_points
GROUP BY ALL
