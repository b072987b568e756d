-- Rows are compared as the text of all their columns.
WITH merged_core AS MATERIALIZED $core_incremental_merge,
stored AS (
    SELECT dimension AS table_name, id::VARCHAR AS id, (label, updated_ts)::VARCHAR AS content
    FROM $small_dimensions_incremental_merge
    UNION ALL SELECT 'dim_location', location_id, l::VARCHAR FROM $dim_location_incremental_merge l
    UNION ALL SELECT 'fact_trips', trip_id, f::VARCHAR FROM $fact_incremental_merge f
), rebuilt AS (
    WITH core_trips AS (FROM merged_core)
    SELECT dimension, id::VARCHAR, (label, updated_ts)::VARCHAR FROM $small_dimension_rows
    UNION ALL SELECT 'dim_location', location_id, l::VARCHAR FROM $dim_location l
    UNION ALL SELECT 'fact_trips', trip_id, f::VARCHAR FROM $fact_trips f
), contents AS (
    SELECT table_name, id, content, count(*) FILTER (is_stored) AS kept,
        count(*) FILTER (NOT is_stored) AS made
    FROM (SELECT *, true AS is_stored FROM stored UNION ALL SELECT *, false FROM rebuilt)
    GROUP BY ALL
)
SELECT table_name, id, sum(kept)::BIGINT AS stored_rows, sum(made)::BIGINT AS rebuilt_rows,
    sum(abs(kept - made))::BIGINT AS unpaired_rows,
    CASE WHEN sum(made) = 0 THEN 'extra' WHEN sum(kept) = 0 THEN 'missing' ELSE 'different' END
        AS problem
FROM contents
GROUP BY table_name, id
HAVING unpaired_rows > 0
