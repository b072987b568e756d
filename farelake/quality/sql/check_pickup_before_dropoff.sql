SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, tpep_dropoff_datetime,
    CASE
        WHEN TIMESTAMP '1900-01-01' IN (tpep_pickup_datetime, tpep_dropoff_datetime)
            THEN 'placeholder'
        WHEN tpep_pickup_datetime = tpep_dropoff_datetime THEN 'equal'
        ELSE 'reversed'
    END AS kind
FROM core_trips
WHERE tpep_dropoff_datetime <= tpep_pickup_datetime
