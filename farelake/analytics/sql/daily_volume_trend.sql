WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trips,
        coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM core_trips
    WHERE tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
    GROUP BY ALL
)
SELECT *,
    (SELECT sum(trips) / 7 FROM days WHERE d.pickup_date - pickup_date BETWEEN 0 AND 6)
        AS trips_7d_avg,
    (
        SELECT sum(revenue)::DECIMAL(20, 2) FROM days
        WHERE pickup_date BETWEEN date_trunc('month', d.pickup_date) AND d.pickup_date
    ) AS revenue_month_to_date,
    (pickup_date - 1 - (SELECT max(pickup_date) FROM days WHERE pickup_date < d.pickup_date))::INT
        AS empty_days_before
FROM days d
