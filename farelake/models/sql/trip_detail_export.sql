SELECT trip_id, date, week_start_date, vendor_name, payment_type_name,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    passenger_count, trip_distance, total_amount, trip_duration_minutes, trip_speed_mph
FROM $fact_trips
LEFT JOIN $dim_date USING (date_id)
LEFT JOIN $dim_vendor USING (vendor_id)
LEFT JOIN $dim_payment_type USING (payment_type_id)
LEFT JOIN $dim_location USING (location_id)
