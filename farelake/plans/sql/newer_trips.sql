-- The staging rows that are newer than core's mark.
FROM staged_trips
WHERE created_timestamp > (SELECT max(created_timestamp) FROM core_trips)
    OR NOT EXISTS (FROM core_trips)
