WITH versions AS (FROM core_trips UNION ALL FROM $newer_trips)
FROM $latest_versions
