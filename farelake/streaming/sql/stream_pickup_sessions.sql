WITH paused AS (
    SELECT *, coalesce(tpep_pickup_datetime >= INTERVAL 30 MINUTE + lag(tpep_pickup_datetime) OVER (
        PARTITION BY pickup_longitude, pickup_latitude ORDER BY tpep_pickup_datetime), true)
        AS starts_spell
    FROM core_trips
    WHERE pickup_longitude <> 0 AND pickup_latitude <> 0
        AND tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
), numbered AS (
    SELECT *, count_if(starts_spell) OVER (
        PARTITION BY pickup_longitude, pickup_latitude ORDER BY tpep_pickup_datetime) AS spell
    FROM paused
)
SELECT pickup_longitude, pickup_latitude,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue
FROM numbered
GROUP BY pickup_longitude, pickup_latitude, spell
HAVING count(*) >= 2
