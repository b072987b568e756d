WITH stamped AS MATERIALIZED (
    SELECT * REPLACE (
        coalesce(created_timestamp, TIMESTAMP '2016-09-05 03:00:00') AS created_timestamp)
    FROM raw_trips
), with_load AS (
    WITH raw_trips AS (FROM stamped) FROM $staging_full_build
), without_load AS (
    WITH raw_trips AS (FROM stamped WHERE created_timestamp::DATE <> DATE '2016-05-09')
    FROM $staging_full_build
)
SELECT a.vendor_id, a.tpep_pickup_datetime, a.pickup_longitude, a.pickup_latitude,
    a.total_amount AS withdrawn_total,
    IF(b.created_timestamp IS NULL, 'removed', 'restored') AS action,
    b.created_timestamp AS restored_timestamp, b.total_amount AS restored_total
FROM with_load a LEFT JOIN without_load b
    ON a.vendor_id = b.vendor_id AND a.tpep_pickup_datetime = b.tpep_pickup_datetime
    AND a.pickup_longitude IS NOT DISTINCT FROM b.pickup_longitude
    AND a.pickup_latitude IS NOT DISTINCT FROM b.pickup_latitude
WHERE a.created_timestamp::DATE = DATE '2016-05-09'
