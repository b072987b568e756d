SELECT table_name, count(updated_ts) AS row_count, count(DISTINCT id) AS distinct_ids,
    count(updated_ts) - count(id) AS null_ids, max(updated_ts) AS max_updated_ts
FROM (
    SELECT unnest(['dim_date', 'dim_location', 'dim_payment_type', 'dim_vendor', 'fact_trips'])
        AS table_name
) LEFT JOIN $star_ids USING (table_name)
GROUP BY ALL
