WITH ids AS (
    SELECT 'dim_date' AS dimension, strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS id,
        created_timestamp AS updated_ts
    FROM core_trips
    UNION ALL SELECT 'dim_payment_type', payment_type, created_timestamp FROM core_trips
    UNION ALL SELECT 'dim_vendor', vendor_id, created_timestamp FROM core_trips
)
SELECT dimension, id, updated_ts, count(*) AS trips,
    count(*) OVER (PARTITION BY dimension, id) AS rows_for_id
FROM ids
GROUP BY dimension, id, updated_ts
