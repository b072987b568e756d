WITH whole AS (
    SELECT year_num, week_num, week_start_date, week_end_date,
        sum(total_trips)::BIGINT AS total_trips
    FROM $weekly_growth
    GROUP BY ALL
)
SELECT *,
    round(round(((total_trips - prev_week_trips) / nullif(prev_week_trips, 0))::DECIMAL(30, 12), 6)
        * 100, 2)::DOUBLE AS wow_growth_rate
FROM (SELECT *, lag(total_trips) OVER (ORDER BY week_start_date) AS prev_week_trips FROM whole)
