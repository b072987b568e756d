WITH tries AS (FROM load_history WHERE table_name = 'raw_trips'),
successes AS (FROM tries WHERE status IN ('loaded', 'with_rejects'))
SELECT filename,
    CASE
        WHEN filename IN (SELECT filename FROM successes) THEN 'changed'
        WHEN filename IN (SELECT filename FROM tries) THEN 'retry'
        ELSE 'new'
    END AS reason
FROM landing_files ANTI JOIN successes USING (filename, checksum)
WHERE filename LIKE '%.csv'
