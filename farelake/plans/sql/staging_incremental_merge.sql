WITH existing AS (FROM staged_trips),
versions AS $clean_deliveries,
incoming AS (
    FROM $latest_versions
    WHERE created_timestamp > (SELECT max(created_timestamp) FROM existing)
        OR NOT EXISTS (FROM existing)
)
FROM $merged_trips
