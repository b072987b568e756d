SELECT
    try_cast(r.vendorid AS INT) AS vendor_id,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    try_cast(r.trip_distance AS DECIMAL(10, 2)) AS trip_distance,
    try_cast(r.passenger_count AS INT) AS passenger_count,
    try_cast(r.pickup_longitude AS DECIMAL(18, 15)) AS pickup_longitude,
    try_cast(r.pickup_latitude AS DECIMAL(18, 15)) AS pickup_latitude,
    try_cast(r.dropoff_longitude AS DECIMAL(18, 15)) AS dropoff_longitude,
    try_cast(r.dropoff_latitude AS DECIMAL(18, 15)) AS dropoff_latitude,
    try_cast(r.ratecodeid AS INT) AS ratecode_id,
    store_and_fwd_flag,
    try_cast(r.payment_type AS INT) AS payment_type,
    try_cast(r.fare_amount AS DECIMAL(10, 2)) AS fare_amount,
    try_cast(r.extra AS DECIMAL(10, 2)) AS extra,
    try_cast(r.mta_tax AS DECIMAL(10, 2)) AS mta_tax,
    try_cast(r.tip_amount AS DECIMAL(10, 2)) AS tip_amount,
    try_cast(r.tolls_amount AS DECIMAL(10, 2)) AS tolls_amount,
    try_cast(r.improvement_surcharge AS DECIMAL(10, 2)) AS improvement_surcharge,
    try_cast(r.total_amount AS DECIMAL(10, 2)) AS total_amount,
    created_timestamp
FROM raw_trips r
WHERE list_bool_and(list_transform(
        [r.vendorid, r.passenger_count, r.ratecodeid, r.payment_type],
        lambda t: t IS NULL OR try_cast(t AS INT) IS NOT NULL))
    AND list_bool_and(list_transform(
        [r.pickup_longitude, r.pickup_latitude, r.dropoff_longitude, r.dropoff_latitude],
        lambda t: t IS NULL OR try_cast(t AS DECIMAL(18, 15)) IS NOT NULL))
    AND list_bool_and(list_transform(
        [r.trip_distance, r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount,
            r.improvement_surcharge, r.total_amount],
        lambda t: t IS NULL OR try_cast(t AS DECIMAL(10, 2)) IS NOT NULL))
    AND list_bool_and(list_transform(
        [r.vendorid, r.passenger_count, r.ratecodeid, r.payment_type, r.pickup_longitude,
            r.pickup_latitude, r.dropoff_longitude, r.dropoff_latitude, r.trip_distance,
            r.fare_amount, r.extra, r.mta_tax, r.tip_amount, r.tolls_amount,
            r.improvement_surcharge, r.total_amount],
        lambda t: t IS NULL
            OR regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')))
