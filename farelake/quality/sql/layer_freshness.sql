WITH layers (table_name, fed_by) AS (
    VALUES ('raw_trips', NULL), ('staged_trips', 'raw_trips'), ('core_trips', 'staged_trips')
), stored AS (
    SELECT 'raw_trips' AS layer, created_timestamp FROM raw_trips
    UNION ALL SELECT 'staged_trips', created_timestamp FROM staged_trips
    UNION ALL SELECT 'core_trips', created_timestamp FROM core_trips
), marked AS (
    SELECT table_name, fed_by, count(layer) AS row_count,
        count(DISTINCT created_timestamp) AS loads, max(created_timestamp) AS mark
    FROM layers LEFT JOIN stored ON layer = table_name
    GROUP BY ALL
)
SELECT own.*,
    (
        SELECT count(*) FROM stored
        WHERE layer = own.fed_by AND (own.mark IS NULL OR created_timestamp > own.mark)
    ) AS rows_waiting,
    (epoch_us(feed.mark) - epoch_us(own.mark)) / 36e8 AS hours_behind
FROM marked own LEFT JOIN marked feed ON feed.table_name = own.fed_by
