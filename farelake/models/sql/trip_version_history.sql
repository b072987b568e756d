WITH per_load AS (
    SELECT *, struct_pack(
        tpep_dropoff_datetime, trip_distance, passenger_count, dropoff_longitude, dropoff_latitude,
        ratecode_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount) AS content
    FROM $deliveries_without_history
    WHERE created_timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude,
            created_timestamp
        ORDER BY content)
), compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude
        ORDER BY created_timestamp) AS changed
    FROM per_load
), numbered AS (
    SELECT *, count_if(changed) OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude
        ORDER BY created_timestamp)::INT AS version
    FROM compared
)
SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, version,
    min(created_timestamp) AS valid_from,
    lead(min(created_timestamp)) OVER (
        PARTITION BY vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude
        ORDER BY version) AS valid_to,
    count(*) AS deliveries, payment_type, tip_amount, total_amount
FROM numbered
GROUP BY vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, version,
    payment_type, tip_amount, total_amount
