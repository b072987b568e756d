WITH driven AS (
    FROM core_trips
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
        AND TIMESTAMP '1900-01-01' NOT IN (tpep_pickup_datetime, tpep_dropoff_datetime)
), events AS (
    SELECT vendor_id, tpep_pickup_datetime AS instant, 1 AS change FROM driven
    UNION ALL SELECT vendor_id, tpep_dropoff_datetime, -1 FROM driven
), levels AS (
    SELECT *, sum(change) OVER (PARTITION BY vendor_id ORDER BY instant)::BIGINT AS under_way
    FROM events
)
SELECT vendor_id, instant::DATE AS pickup_date, count(*) AS trips_started,
    max(under_way) AS peak_trips, first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM levels
WHERE change = 1
GROUP BY ALL
