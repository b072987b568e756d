WITH newer AS $newer_trips,
incoming AS (WITH core_trips AS (FROM newer) FROM $dim_location)
FROM $dim_location ANTI JOIN incoming USING (location_id)
UNION ALL
FROM incoming
