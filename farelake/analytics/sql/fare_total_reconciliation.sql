SELECT vendor_id, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
    count(*) - count(gap) AS incomplete,
    count(*) FILTER (gap > 0) AS overbilled,
    count(*) FILTER (gap < 0) AS underbilled,
    coalesce(sum(gap), 0)::DECIMAL(20, 2) AS net_difference,
    coalesce(sum(abs(gap)), 0)::DECIMAL(20, 2) AS abs_difference
FROM (
    SELECT *, total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
        - improvement_surcharge AS gap
    FROM core_trips)
GROUP BY ALL
