WITH newer AS $newer_trips,
existing AS $small_dimension_rows,
incoming AS (WITH core_trips AS (FROM newer) FROM $small_dimension_rows)
SELECT *, 'kept' AS action FROM existing ANTI JOIN incoming USING (dimension, id)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN existing USING (dimension, id)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN existing USING (dimension, id)
