-- The star figures in a relation named existing, after they have taken the trips named newer.
WITH incoming AS (
    WITH core_trips AS (FROM newer)
    FROM $star_figures WHERE table_name <> 'fact_trips'
    UNION ALL SELECT 'fact_trips', trip_id, updated_ts, total_amount FROM $stream_star_upsert
)
FROM existing ANTI JOIN incoming USING (table_name, id)
UNION ALL
SELECT incoming.* FROM incoming LEFT JOIN existing USING (table_name, id)
