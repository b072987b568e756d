-- The rows of the three small dimensions in one shape.
SELECT 'dim_date' AS dimension, date_id AS id, date::VARCHAR AS label, updated_ts FROM $dim_date
UNION ALL SELECT 'dim_payment_type', * FROM $dim_payment_type
UNION ALL SELECT 'dim_vendor', * FROM $dim_vendor
