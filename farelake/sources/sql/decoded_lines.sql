-- Every landing line with its raw columns, and the reason to reject it if there is one.
WITH split AS (
    SELECT file_id, line_no, f.filename, line, names,
        list_transform(string_split(line, ','), lambda field:
            CASE WHEN trim(field, ' ') NOT IN ('\N', 'NULL', 'null', '') THEN trim(field, ' ') END
        ) AS fields
    FROM landing_lines LEFT JOIN $header_names f USING (file_id)
), texts AS (
    SELECT *,
        fields[list_position(names, 'vendorid')] AS vendorid,
        fields[list_position(names, 'tpep_pickup_datetime')] AS tpep_pickup_datetime,
        fields[list_position(names, 'tpep_dropoff_datetime')] AS tpep_dropoff_datetime,
        fields[list_position(names, 'passenger_count')] AS passenger_count,
        fields[list_position(names, 'trip_distance')] AS trip_distance,
        fields[list_position(names, 'pickup_longitude')] AS pickup_longitude,
        fields[list_position(names, 'pickup_latitude')] AS pickup_latitude,
        fields[list_position(names, 'ratecodeid')] AS ratecodeid,
        fields[list_position(names, 'store_and_fwd_flag')] AS store_and_fwd_flag,
        fields[list_position(names, 'dropoff_longitude')] AS dropoff_longitude,
        fields[list_position(names, 'dropoff_latitude')] AS dropoff_latitude,
        fields[list_position(names, 'payment_type')] AS payment_type,
        fields[list_position(names, 'fare_amount')] AS fare_amount,
        fields[list_position(names, 'extra')] AS extra,
        fields[list_position(names, 'mta_tax')] AS mta_tax,
        fields[list_position(names, 'tip_amount')] AS tip_amount,
        fields[list_position(names, 'tolls_amount')] AS tolls_amount,
        fields[list_position(names, 'improvement_surcharge')] AS improvement_surcharge,
        fields[list_position(names, 'total_amount')] AS total_amount,
        fields[list_position(names, 'created_timestamp')] AS created_timestamp
    FROM split
)
SELECT * EXCLUDE (names, fields) REPLACE (
        try_cast(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
        try_cast(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
        try_cast(created_timestamp AS TIMESTAMP) AS created_timestamp),
    CASE
        WHEN names IS NULL THEN 'no_header'
        WHEN len(names) <> len(fields) THEN 'field_count'
        WHEN len(list_filter(
            [texts.tpep_pickup_datetime, texts.tpep_dropoff_datetime, texts.created_timestamp],
            lambda t: t IS NOT NULL AND (
                try_cast(t AS TIMESTAMP) IS NULL OR t LIKE '0000%' OR NOT regexp_full_match(
                    t, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
        )) > 0 THEN 'bad_time'
    END AS reason
FROM texts
