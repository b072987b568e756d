-- Core trips with the ids and measures that the fact derives.
SELECT *,
    md5(vendor_id || '|' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%g')
        || '|' || pickup_longitude || '|' || pickup_latitude) AS trip_id,
    md5(pickup_longitude || '|' || pickup_latitude
        || '|' || dropoff_longitude || '|' || dropoff_latitude) AS location_id,
    strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS date_id,
    (epoch_us(date_trunc('minute', tpep_dropoff_datetime))
        - epoch_us(date_trunc('minute', tpep_pickup_datetime))) // 60000000
        AS trip_duration_minutes,
    CASE WHEN trip_duration_minutes > 0 THEN round(
        (trip_distance / round(trip_duration_minutes / 60, 6))::DECIMAL(38, 10), 2)::DOUBLE
    END AS trip_speed_mph
FROM core_trips
