-- The relation named existing after an upsert from the one named incoming.
FROM existing
ANTI JOIN incoming USING (vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude)
UNION ALL
SELECT incoming.* FROM incoming
LEFT JOIN existing USING (vendor_id, tpep_pickup_datetime, pickup_longitude, pickup_latitude)
