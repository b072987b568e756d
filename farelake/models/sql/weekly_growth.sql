WITH weeks AS (
    SELECT isoyear(tpep_pickup_datetime)::INT AS year_num,
        month(tpep_pickup_datetime)::INT AS month_num,
        week(tpep_pickup_datetime)::INT AS week_num,
        date_trunc('week', tpep_pickup_datetime)::DATE AS week_start_date,
        date_trunc('week', tpep_pickup_datetime)::DATE + 6 AS week_end_date,
        count(*) FILTER (pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL)
            AS total_trips,
        min(tpep_pickup_datetime) AS first_pickup
    FROM core_trips
    GROUP BY ALL
)
SELECT * EXCLUDE (first_pickup, previous),
    round(round(((total_trips - previous) / nullif(previous, 0))::DECIMAL(30, 12), 6)
        * 100, 2)::DOUBLE AS wow_growth_rate
FROM (SELECT *, lag(total_trips) OVER (ORDER BY first_pickup) AS previous FROM weeks)
