-- Core trips with the names of their vendor and payment type.
SELECT t.*, vendor_name, payment_type_name
FROM core_trips t
JOIN $dim_vendor USING (vendor_id)
JOIN $dim_payment_type ON payment_type IS NOT DISTINCT FROM payment_type_id
