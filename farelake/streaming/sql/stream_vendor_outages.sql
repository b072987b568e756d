SELECT vendor_id, tpep_pickup_datetime AS gap_start,
    lead(tpep_pickup_datetime) OVER (PARTITION BY vendor_id ORDER BY tpep_pickup_datetime)
        AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS gap_minutes
FROM core_trips
WHERE tpep_pickup_datetime <> TIMESTAMP '1900-01-01'
QUALIFY gap_end > gap_start + INTERVAL 6 HOUR
