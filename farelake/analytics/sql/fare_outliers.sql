WITH priced AS (FROM core_trips WHERE trip_distance > 0 AND fare_amount IS NOT NULL),
peers AS (
    SELECT ratecode_id AS tariff, floor(trip_distance) AS miles,
        list_sort(list(fare_amount))[ceil(count(*) / 4)::BIGINT] AS q1,
        list_sort(list(fare_amount))[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM priced
    GROUP BY ALL
    HAVING count(*) >= 20
)
SELECT vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude, ratecode_id,
    trip_distance, fare_amount, q1, q3
FROM priced JOIN peers ON ratecode_id IS NOT DISTINCT FROM tariff AND floor(trip_distance) = miles
WHERE fare_amount < q1 - 3 * (q3 - q1) OR fare_amount > q3 + 3 * (q3 - q1)
