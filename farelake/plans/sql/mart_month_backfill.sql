WITH candidates AS (
    SELECT *, 1 AS origin FROM staged_trips
    WHERE created_timestamp <= (SELECT max(created_timestamp) FROM core_trips)
    UNION ALL
    SELECT *, 2 FROM core_trips
), rebuilt AS (
    FROM core_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> '2016-01'
    UNION ALL
    FROM $preferred_candidates WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2016-01'
)
FROM (WITH core_trips AS (FROM rebuilt) FROM $fact_trips)
