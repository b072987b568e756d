WITH newer AS $newer_trips,
existing AS $fact_trips,
incoming AS (WITH core_trips AS (FROM newer) FROM $stream_star_upsert)
FROM existing ANTI JOIN incoming USING (trip_id)
UNION ALL
SELECT incoming.* FROM incoming LEFT JOIN existing USING (trip_id)
