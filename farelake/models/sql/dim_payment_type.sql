WITH labels (payment_type, label) AS (
    VALUES (1, 'Credit Card'), (2, 'Cash'), (3, 'No Charge'), (4, 'Dispute'), (5, 'Unknown')
)
SELECT payment_type AS payment_type_id, coalesce(label, 'Other') AS payment_type_name,
    max(created_timestamp) AS updated_ts
FROM core_trips LEFT JOIN labels USING (payment_type)
GROUP BY ALL
