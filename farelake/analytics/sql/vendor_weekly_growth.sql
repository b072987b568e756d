WITH counts AS (
    SELECT vendor_id, date_trunc('week', tpep_pickup_datetime)::DATE AS monday, count(*) AS n
    FROM core_trips
    WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
        AND tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
    GROUP BY ALL
), grid AS (
    SELECT vendor_id, unnest((SELECT list(DISTINCT monday) FROM counts)) AS week_start_date
    FROM (SELECT DISTINCT vendor_id FROM counts)
)
SELECT g.vendor_id, week_start_date, coalesce(this.n, 0) AS trips,
    trips / sum(this.n) OVER (PARTITION BY week_start_date) AS market_share,
    coalesce(earlier.n, 0) AS prev_week_trips,
    100 * (trips - earlier.n) / earlier.n AS growth_pct
FROM grid g
LEFT JOIN counts this ON this.vendor_id = g.vendor_id AND this.monday = week_start_date
LEFT JOIN counts earlier ON earlier.vendor_id = g.vendor_id AND earlier.monday = week_start_date - 7
