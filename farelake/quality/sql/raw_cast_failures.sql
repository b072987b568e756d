WITH texts AS (
    UNPIVOT (
        SELECT * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime, store_and_fwd_flag)
        FROM raw_trips
    ) ON COLUMNS(* EXCLUDE created_timestamp) INTO NAME column_name VALUE raw_value
), judged AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(
            raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN 'not_a_number'
        WHEN CASE
            WHEN column_name IN ('vendorid', 'passenger_count', 'ratecodeid', 'payment_type')
                THEN try_cast(raw_value AS INT) IS NULL
            WHEN column_name LIKE '%itude' THEN try_cast(raw_value AS DECIMAL(18, 15)) IS NULL
            ELSE try_cast(raw_value AS DECIMAL(10, 2)) IS NULL
        END THEN 'overflow'
    END AS reason
    FROM texts
)
SELECT column_name, raw_value, reason, count(*) AS row_count,
    min(created_timestamp) AS first_load, max(created_timestamp) AS last_load
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
