SELECT filename, load_time, status
FROM load_history
WHERE table_name = 'raw_trips'
    AND load_time BETWEEN TIMESTAMP '2016-08-29 03:00:00' AND TIMESTAMP '2016-09-05 03:00:00'
