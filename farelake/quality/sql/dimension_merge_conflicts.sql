WITH newer AS $newer_trips,
existing AS $dimension_rows_per_load,
incoming AS (WITH core_trips AS (FROM newer) FROM $dimension_rows_per_load)
SELECT DISTINCT dimension, id, rows_for_id AS source_rows,
    IF(EXISTS (FROM existing e WHERE e.dimension = i.dimension AND e.id = i.id),
        'ambiguous_update', 'repeated_insert') AS outcome
FROM incoming i
WHERE rows_for_id > 1
