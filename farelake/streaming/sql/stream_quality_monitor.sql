SELECT created_timestamp, count(*) AS row_count,
    count(*) FILTER (vendorid IS NULL) AS null_vendor,
    count(*) FILTER (tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL) AS missing_time,
    count(*) FILTER (tpep_pickup_datetime > tpep_dropoff_datetime) AS reversed_time,
    count(*) FILTER (tpep_pickup_datetime < created_timestamp - INTERVAL 15 DAY) AS late_trips,
    count(*) FILTER (tpep_pickup_datetime > created_timestamp) AS future_trips
FROM raw_trips
GROUP BY ALL
