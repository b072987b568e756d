WITH facts AS (WITH core_trips AS (FROM staged_trips) FROM $fact_trips),
used AS (
    UNPIVOT (
        SELECT date_id::VARCHAR AS dim_date, location_id AS dim_location,
            payment_type_id::VARCHAR AS dim_payment_type, vendor_id::VARCHAR AS dim_vendor
        FROM facts
    ) ON COLUMNS(*) INTO NAME table_name VALUE id
)
SELECT table_name AS dimension, id AS missing_id, count(*) AS fact_rows
FROM used ANTI JOIN $star_ids USING (table_name, id)
GROUP BY ALL
