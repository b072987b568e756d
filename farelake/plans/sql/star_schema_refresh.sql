WITH newer AS $newer_trips,
existing AS $star_ids,
incoming AS (
    FROM (WITH core_trips AS (FROM newer) FROM $star_ids)
    QUALIFY id IS NULL
        OR 1 = row_number() OVER (PARTITION BY table_name, id ORDER BY updated_ts DESC)
), fates AS (
    SELECT table_name, IF(i.id IS NULL, 'kept', 'updated') AS fate,
        coalesce(i.updated_ts, e.updated_ts) AS updated_ts
    FROM existing e LEFT JOIN incoming i USING (table_name, id)
    UNION ALL
    SELECT table_name, 'inserted', updated_ts
    FROM incoming ANTI JOIN existing USING (table_name, id)
)
SELECT table_name,
    count(*) FILTER (fate <> 'inserted') AS rows_before,
    count(*) FILTER (fate = 'updated') AS rows_updated,
    count(*) FILTER (fate = 'inserted') AS rows_inserted,
    count(fate) AS rows_after,
    max(updated_ts) AS max_updated_ts
FROM (
    SELECT unnest(['dim_date', 'dim_location', 'dim_payment_type', 'dim_vendor', 'fact_trips'])
        AS table_name
) LEFT JOIN fates USING (table_name)
GROUP BY ALL
