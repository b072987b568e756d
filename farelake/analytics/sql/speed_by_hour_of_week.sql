WITH hours AS (
    SELECT isodow(tpep_pickup_datetime)::INT AS iso_weekday,
        hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS trips,
        list_sort(list(trip_speed_mph)) AS speeds,
        list_sort(list(trip_duration_minutes)) AS durations
    FROM $trips_with_ids
    WHERE trip_speed_mph > 0
        AND TIMESTAMP '1900-01-01' NOT IN (tpep_pickup_datetime, tpep_dropoff_datetime)
    GROUP BY ALL
)
SELECT iso_weekday, pickup_hour, trips,
    speeds[ceil(10 * trips / 100)::BIGINT] AS speed_p10,
    speeds[ceil(50 * trips / 100)::BIGINT] AS speed_p50,
    speeds[ceil(90 * trips / 100)::BIGINT] AS speed_p90,
    durations[ceil(50 * trips / 100)::BIGINT] AS minutes_p50
FROM hours
