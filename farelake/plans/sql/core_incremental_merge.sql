WITH existing AS (FROM core_trips), incoming AS $core_merge_source
FROM $merged_trips
