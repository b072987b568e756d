WITH labels (vendor_id, label) AS (VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.'))
SELECT vendor_id, coalesce(label, 'Unknown') AS vendor_name, max(created_timestamp) AS updated_ts
FROM core_trips LEFT JOIN labels USING (vendor_id)
GROUP BY ALL
