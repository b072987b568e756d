-- The repaired trips that have a location.
FROM $trips_repaired
WHERE (pickup_longitude <> 0 OR pickup_latitude <> 0)
    AND (dropoff_longitude <> 0 OR dropoff_latitude <> 0)
