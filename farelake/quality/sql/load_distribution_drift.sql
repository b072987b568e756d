-- What does not have to change band is the overlap of the two distributions.
WITH scaled AS (
    SELECT created_timestamp, 'trip_distance' AS measure, trip_distance / 2 AS size FROM core_trips
    UNION ALL SELECT created_timestamp, 'trip_duration_minutes', trip_duration_minutes / 5
        FROM $trips_with_ids
    UNION ALL SELECT created_timestamp, 'total_amount', total_amount / 8 FROM core_trips
    UNION ALL SELECT created_timestamp, 'pickup_hour', hour(tpep_pickup_datetime) / 2
        FROM core_trips
    UNION ALL SELECT created_timestamp, 'payment_type',
        IF(payment_type BETWEEN 1 AND 5, payment_type, NULL) FROM core_trips
), bands AS MATERIALIZED (
    SELECT created_timestamp, measure,
        CASE WHEN size < 0 THEN -1 WHEN size > 12 THEN 12 ELSE floor(size) END AS band,
        count(*) AS n
    FROM scaled
    GROUP BY ALL
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY created_timestamp, measure) AS own_share,
        (
            SELECT sum(IF(band IS NOT DISTINCT FROM b.band, n, 0)) / sum(n) FROM bands
            WHERE measure = b.measure AND created_timestamp < b.created_timestamp
        ) AS earlier_share
    FROM bands b
)
SELECT created_timestamp, measure, sum(n)::BIGINT AS trips,
    1 - sum(IF(own_share < earlier_share, own_share, earlier_share)) AS drift
FROM shares
GROUP BY ALL
