WITH known AS (
    SELECT [
        'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
        'trip_distance', 'pickup_longitude', 'pickup_latitude', 'ratecodeid', 'store_and_fwd_flag',
        'dropoff_longitude', 'dropoff_latitude', 'payment_type', 'fare_amount', 'extra', 'mta_tax',
        'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'created_timestamp'
    ]
), headers AS (
    SELECT *, (FROM known) AS raw_columns FROM $header_names WHERE header IS NOT NULL
), placed AS (
    SELECT *, list_filter(
        list_transform(raw_columns, lambda c: list_position(names, c)), lambda p: p > 0) AS places
    FROM headers
)
SELECT filename,
    coalesce(array_to_string(
        list_filter(raw_columns[1:19], lambda c: NOT list_contains(names, c)), ','), '')
        AS missing_columns,
    coalesce(array_to_string(
        list_filter(names, lambda n: NOT list_contains(raw_columns, n)), ','), '')
        AS unknown_columns,
    len(list_filter(map_values(list_histogram(names)), lambda uses: uses > 1))::INT
        AS repeated_names,
    places <> list_sort(places) AS reordered,
    (SELECT count(*) FROM landing_lines l WHERE l.file_id = placed.file_id) AS line_count
FROM placed
