SELECT (3 - bit_count(grouping(pickup_month, vendor_name, payment_type_name)))::INT AS detail_level,
    pickup_month, vendor_name, payment_type_name, count(*) AS trips,
    coalesce(sum(fare_amount), 0)::DECIMAL(20, 2) AS fares,
    coalesce(sum(tip_amount), 0)::DECIMAL(20, 2) AS tips,
    coalesce(sum(tolls_amount), 0)::DECIMAL(20, 2) AS tolls,
    coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM $named_trips)
GROUP BY ROLLUP (pickup_month, vendor_name, payment_type_name)
HAVING count(*) > 0
