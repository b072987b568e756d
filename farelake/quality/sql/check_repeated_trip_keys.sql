SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude,
    count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
    min(created_timestamp) AS first_load, max(created_timestamp) AS last_load
FROM core_trips t
GROUP BY ALL
HAVING count(*) > 1
