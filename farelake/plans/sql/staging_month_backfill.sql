WITH candidates AS (
    SELECT *, 1 AS origin FROM $clean_deliveries
    WHERE created_timestamp <= (SELECT max(created_timestamp) FROM staged_trips)
    UNION ALL
    SELECT *, 2 FROM staged_trips
)
FROM staged_trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> '2016-02'
UNION ALL
FROM $preferred_candidates WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2016-02'
