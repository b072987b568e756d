SELECT trip_id, vendor_id, payment_type AS payment_type_id, date_id, location_id,
    passenger_count, trip_distance, ratecode_id, store_and_fwd_flag, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, trip_duration_minutes,
    trip_speed_mph, created_timestamp AS updated_ts
FROM $trips_with_ids
