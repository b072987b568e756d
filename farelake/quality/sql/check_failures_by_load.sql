WITH labels AS (
    SELECT check_name || IF(column_name = '*', '', ':' || column_name) AS check_label
    FROM $trip_check_failures
    WHERE check_name <> 'unique_combination'
), loads AS (
    SELECT created_timestamp, count(*) AS row_count,
        unnest((SELECT list(check_label) FROM labels)) AS check_label
    FROM core_trips
    GROUP BY created_timestamp
), failed AS (
    SELECT created_timestamp, unnest(string_split(failed_checks, ',')) AS check_label, 1 AS failure
    FROM $check_failing_trips
), counts AS MATERIALIZED (
    SELECT created_timestamp, row_count, check_label, count(failure) AS failing_rows
    FROM loads LEFT JOIN failed USING (created_timestamp, check_label)
    GROUP BY ALL
)
SELECT *, failing_rows / row_count AS failure_rate,
    (
        SELECT sum(failing_rows) / sum(row_count) FROM counts
        WHERE check_label = c.check_label AND created_timestamp < c.created_timestamp
    ) AS earlier_rate
FROM counts c
