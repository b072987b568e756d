WITH firsts AS (
    SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude,
        min(created_timestamp) AS load_time
    FROM $deliveries_without_history
    WHERE created_timestamp IS NOT NULL AND tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
        AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT date_trunc('week', tpep_pickup_datetime)::DATE AS week_start_date, load_time,
        count(*) AS new_trips
    FROM firsts
    GROUP BY ALL
)
SELECT *,
    sum(new_trips) OVER (PARTITION BY week_start_date ORDER BY load_time)::BIGINT AS trips_so_far,
    trips_so_far / sum(new_trips) OVER (PARTITION BY week_start_date) AS share_of_final
FROM weeks
