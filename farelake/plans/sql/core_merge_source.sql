-- The rows that the next core merge takes.
WITH newer AS $newer_trips,
versions AS (FROM newer WHERE pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL)
FROM $latest_versions
UNION ALL
FROM newer WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL
