WITH remaining AS $deliveries_without_history,
steps AS (
    SELECT created_timestamp, 1 AS step FROM raw_trips
    UNION ALL SELECT created_timestamp, 2 FROM $trips_typed
    UNION ALL SELECT created_timestamp, 3 FROM remaining
    UNION ALL SELECT created_timestamp, 4 FROM remaining GROUP BY
        created_timestamp, vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude
    UNION ALL SELECT created_timestamp, 5 FROM $staging_full_build
)
SELECT created_timestamp,
    count(*) FILTER (step = 1) AS raw_rows,
    count(*) FILTER (step = 1) - count(*) FILTER (step = 2) AS unreadable,
    count(*) FILTER (step = 2) - count(*) FILTER (step = 3) AS invalid_location,
    count(*) FILTER (step = 3) - count(*) FILTER (step = 4) AS duplicate_in_load,
    count(*) FILTER (step = 4) - count(*) FILTER (step = 5) AS superseded,
    count(*) FILTER (step = 5) AS kept
FROM steps
GROUP BY ALL
