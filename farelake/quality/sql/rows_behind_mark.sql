WITH matched AS (
    SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, created_timestamp,
        (
            SELECT max(c.created_timestamp) FROM core_trips c
            WHERE c.vendor_id = s.vendor_id AND c.tpep_pickup_datetime = s.tpep_pickup_datetime
                AND c.pickup_longitude IS NOT DISTINCT FROM s.pickup_longitude
                AND c.pickup_latitude IS NOT DISTINCT FROM s.pickup_latitude
        ) AS core_timestamp
    FROM staged_trips s
    WHERE created_timestamp <= (SELECT max(created_timestamp) FROM core_trips)
)
SELECT *, IF(core_timestamp IS NULL, 'missing', 'stale') AS problem
FROM matched
WHERE (core_timestamp >= created_timestamp) IS NOT TRUE
