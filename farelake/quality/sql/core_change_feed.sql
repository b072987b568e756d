WITH versions AS (FROM core_trips),
compared AS (
    SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, s.created_timestamp,
        c.created_timestamp IS NULL AS is_new,
        concat_ws(',',
            IF(s.tpep_dropoff_datetime IS DISTINCT FROM c.tpep_dropoff_datetime,
                'tpep_dropoff_datetime', NULL),
            IF(s.trip_distance IS DISTINCT FROM c.trip_distance, 'trip_distance', NULL),
            IF(s.passenger_count IS DISTINCT FROM c.passenger_count,
                'passenger_count', NULL),
            IF(s.dropoff_longitude IS DISTINCT FROM c.dropoff_longitude,
                'dropoff_longitude', NULL),
            IF(s.dropoff_latitude IS DISTINCT FROM c.dropoff_latitude,
                'dropoff_latitude', NULL),
            IF(s.ratecode_id IS DISTINCT FROM c.ratecode_id, 'ratecode_id', NULL),
            IF(s.store_and_fwd_flag IS DISTINCT FROM c.store_and_fwd_flag,
                'store_and_fwd_flag', NULL),
            IF(s.payment_type IS DISTINCT FROM c.payment_type, 'payment_type', NULL),
            IF(s.fare_amount IS DISTINCT FROM c.fare_amount, 'fare_amount', NULL),
            IF(s.extra IS DISTINCT FROM c.extra, 'extra', NULL),
            IF(s.mta_tax IS DISTINCT FROM c.mta_tax, 'mta_tax', NULL),
            IF(s.tip_amount IS DISTINCT FROM c.tip_amount, 'tip_amount', NULL),
            IF(s.tolls_amount IS DISTINCT FROM c.tolls_amount, 'tolls_amount', NULL),
            IF(s.improvement_surcharge IS DISTINCT FROM c.improvement_surcharge,
                'improvement_surcharge', NULL),
            IF(s.total_amount IS DISTINCT FROM c.total_amount, 'total_amount', NULL)
        ) AS differences,
        coalesce(s.total_amount, 0) - coalesce(c.total_amount, 0) AS total_change
    FROM $core_merge_source s
    LEFT JOIN $latest_versions c
        USING (vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude)
)
SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, created_timestamp,
    CASE WHEN is_new THEN 'insert' WHEN differences <> '' THEN 'update' ELSE 'unchanged' END
        AS action,
    IF(is_new, '', differences) AS changed_columns,
    total_change::DECIMAL(11, 2) AS total_change
FROM compared
