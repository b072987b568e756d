WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM core_trips),
cells AS (
    FROM (SELECT n, COLUMNS(* EXCLUDE n)::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE n)))
), failed AS (
    SELECT n, 'not_null:' || name AS label FROM cells
        WHERE text IS NULL AND name <> 'passenger_count'
    UNION ALL SELECT n, 'non_zero:' || name FROM cells
        WHERE name LIKE '%itude' AND try_cast(text AS DOUBLE) = 0
    UNION ALL SELECT n, 'accepted_values:vendor_id' FROM numbered WHERE vendor_id NOT IN (1, 2)
    UNION ALL SELECT n, 'between:passenger_count' FROM numbered
        WHERE passenger_count < 0 OR passenger_count > 9
    UNION ALL SELECT n, 'time_order' FROM numbered
        WHERE tpep_dropoff_datetime < tpep_pickup_datetime
)
SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, created_timestamp,
    failed_checks
FROM numbered
JOIN (SELECT n, string_agg(label, ',' ORDER BY label) AS failed_checks FROM failed GROUP BY n)
    USING (n)
