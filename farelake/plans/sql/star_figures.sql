-- The id, load time and revenue of every row of the five star schema tables.
SELECT *, NULL::DECIMAL(10, 2) AS amount FROM $star_ids WHERE table_name <> 'fact_trips'
UNION ALL SELECT 'fact_trips', trip_id, updated_ts, total_amount FROM $fact_trips
