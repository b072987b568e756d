WITH days AS (
    SELECT tpep_pickup_datetime::DATE AS date, max(created_timestamp) AS updated_ts
    FROM core_trips
    GROUP BY ALL
)
SELECT strftime(date, '%Y%m%d')::INT AS date_id, date, isoyear(date)::INT AS year,
    month(date)::INT AS month, week(date)::INT AS week, day(date)::INT AS day,
    date_trunc('week', date)::DATE AS week_start_date, week_start_date + 6 AS week_end_date,
    updated_ts
FROM days
