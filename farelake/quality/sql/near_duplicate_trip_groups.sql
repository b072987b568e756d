WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime) AS n
    FROM (
        SELECT DISTINCT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude,
            tpep_dropoff_datetime
        FROM core_trips
        WHERE TIMESTAMP '1900-01-01' NOT IN (tpep_pickup_datetime, tpep_dropoff_datetime))
), links AS MATERIALIZED (
    SELECT a.n AS here, b.n AS there
    FROM records a JOIN records b USING (vendor_id, pickup_longitude, pickup_latitude)
    WHERE abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 10000000
        AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 10000000
), reached (n, other) AS (
    FROM links
    UNION
    SELECT n, there FROM reached JOIN links ON here = other
), members AS (
    SELECT n, min(other) AS earliest, count(*) AS group_size FROM reached GROUP BY n
)
SELECT r.* EXCLUDE (n), g.tpep_pickup_datetime AS group_pickup,
    g.tpep_dropoff_datetime AS group_dropoff, group_size
FROM members m JOIN records r ON r.n = m.n JOIN records g ON g.n = m.earliest
WHERE group_size > 1
