WITH core_1 AS MATERIALIZED $core_incremental_merge,
staging_3 AS MATERIALIZED $staging_incremental_merge,
core_4 AS MATERIALIZED (
    WITH staged_trips AS (FROM staging_3), core_trips AS (FROM core_1) FROM $core_incremental_merge
), star_0 AS MATERIALIZED $star_figures,
fact_2 AS MATERIALIZED (
    WITH existing AS (FROM star_0), newer AS (WITH staged_trips AS (FROM core_1) FROM $newer_trips)
    FROM $refreshed_star_figures WHERE table_name = 'fact_trips'
), fact_5 AS (
    WITH existing AS (FROM fact_2), newer AS (
        WITH staged_trips AS (FROM core_4),
            core_trips AS (SELECT updated_ts AS created_timestamp FROM fact_2)
        FROM $newer_trips
    )
    FROM $refreshed_star_figures WHERE table_name = 'fact_trips'
), dimensions_5 AS (
    WITH existing AS (FROM star_0), newer AS (WITH staged_trips AS (FROM core_4) FROM $newer_trips)
    FROM $refreshed_star_figures WHERE table_name <> 'fact_trips'
), states (runs, table_name, loaded, amount) AS (
    SELECT [0, 1, 2], 'staged_trips', created_timestamp, total_amount FROM staged_trips
    UNION ALL SELECT [3, 4, 5], 'staged_trips', created_timestamp, total_amount FROM staging_3
    UNION ALL SELECT [0], 'core_trips', created_timestamp, total_amount FROM core_trips
    UNION ALL SELECT [1, 2, 3], 'core_trips', created_timestamp, total_amount FROM core_1
    UNION ALL SELECT [4, 5], 'core_trips', created_timestamp, total_amount FROM core_4
    UNION ALL
    SELECT IF(table_name = 'fact_trips', [0, 1], [0, 1, 2, 3, 4]), * EXCLUDE (id) FROM star_0
    UNION ALL SELECT [2, 3, 4], * EXCLUDE (id) FROM fact_2
    UNION ALL SELECT [5], * EXCLUDE (id) FROM fact_5
    UNION ALL SELECT [5], * EXCLUDE (id) FROM dimensions_5
), after_run AS MATERIALIZED (
    SELECT unnest(runs) AS run_no, table_name, loaded, amount, true AS is_row FROM states
), marks_before AS (
    SELECT run_no + 1 AS run_no, table_name, max(loaded) AS mark_before FROM after_run GROUP BY ALL
), every_run AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS run_no, table_name FROM (
        SELECT unnest(['staged_trips', 'core_trips', 'fact_trips', 'dim_date', 'dim_location',
            'dim_payment_type', 'dim_vendor']) AS table_name
    )
)
SELECT run_no, table_name,
    count(is_row) FILTER (mark_before IS NULL OR loaded > mark_before) AS rows_merged,
    count(is_row) AS row_count, max(loaded) AS mark, sum(amount)::DECIMAL(20, 2) AS revenue
FROM every_run
LEFT JOIN after_run USING (run_no, table_name)
LEFT JOIN marks_before USING (run_no, table_name)
GROUP BY ALL
