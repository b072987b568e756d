WITH weekly AS (
    SELECT *, date_trunc('week', tpep_pickup_datetime)::DATE AS week_start_date,
        fare_amount > 0 AND tip_amount >= 0 AS tippable
    FROM $named_trips
    WHERE tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
)
SELECT week_start_date, payment_type_name, count(*) AS trips,
    count(*) / sum(count(*)) OVER (PARTITION BY week_start_date) AS share,
    count(*) FILTER (tippable AND tip_amount > 0) AS tipped_trips,
    sum(tip_amount) FILTER (tippable)::DOUBLE / sum(fare_amount) FILTER (tippable)::DOUBLE
        AS tip_rate
FROM weekly
GROUP BY week_start_date, payment_type_name
