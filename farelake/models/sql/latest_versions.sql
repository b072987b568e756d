-- The winning row per trip key of a relation named versions.
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude
    ORDER BY created_timestamp DESC NULLS FIRST,
        tpep_dropoff_datetime, trip_distance, passenger_count, dropoff_longitude, dropoff_latitude,
        ratecode_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount)
