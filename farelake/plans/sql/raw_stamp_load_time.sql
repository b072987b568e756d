SELECT coalesce(r.created_timestamp, TIMESTAMP '2016-09-05 03:00:00') AS created_timestamp,
    count(*) AS row_count,
    count(*) - count(r.created_timestamp) AS stamped_rows,
    (SELECT count(*) FROM raw_trips) AS table_rows
FROM raw_trips r
GROUP BY 1
