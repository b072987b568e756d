SELECT DISTINCT ON (location_id)
    location_id, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    created_timestamp AS updated_ts
FROM $trips_with_ids
ORDER BY updated_ts DESC, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
