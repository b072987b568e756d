WITH winners AS (
    SELECT * EXCLUDE (trip_id, location_id, date_id, trip_duration_minutes, trip_speed_mph)
    FROM $trips_with_ids
    QUALIFY trip_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY trip_id ORDER BY created_timestamp DESC, tpep_pickup_datetime,
        tpep_dropoff_datetime, trip_distance, passenger_count, dropoff_longitude, dropoff_latitude,
        ratecode_id, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount)
)
FROM (WITH core_trips AS (FROM winners) FROM $fact_trips)
