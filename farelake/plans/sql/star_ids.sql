-- The id and load time of every row of the five star schema tables.
SELECT 'dim_date' AS table_name, date_id::VARCHAR AS id, updated_ts FROM $dim_date
UNION ALL SELECT 'dim_location', location_id, updated_ts FROM $dim_location
UNION ALL SELECT 'dim_payment_type', payment_type_id::VARCHAR, updated_ts FROM $dim_payment_type
UNION ALL SELECT 'dim_vendor', vendor_id::VARCHAR, updated_ts FROM $dim_vendor
UNION ALL SELECT 'fact_trips', trip_id, updated_ts FROM $fact_trips
