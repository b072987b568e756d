WITH merged AS MATERIALIZED $fact_incremental_merge,
dated AS (
    SELECT 'built' AS reading, trip_id, d.* FROM $fact_trips LEFT JOIN $dim_date d USING (date_id)
    UNION ALL
    SELECT 'fact_merged', trip_id, d.* FROM merged LEFT JOIN $dim_date d USING (date_id)
    UNION ALL
    SELECT unnest(['refreshed', 'reopened']), trip_id, d.*
    FROM merged LEFT JOIN $refreshed_dim_date d USING (date_id)
), weeks AS (
    SELECT reading, year AS year_num, month AS month_num, week AS week_num, week_start_date,
        week_end_date, count(trip_id) AS total_trips, min(date) AS first_day
    FROM dated
    GROUP BY ALL
)
SELECT * EXCLUDE (first_day, previous),
    round(round(((total_trips - previous) / nullif(previous, 0))::DECIMAL(30, 12), 6)
        * 100, 2)::DOUBLE AS wow_growth_rate
FROM (
    SELECT *, lag(total_trips) OVER (PARTITION BY reading ORDER BY first_day) AS previous FROM weeks
)
