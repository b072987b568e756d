-- The date dimension after it has taken the staging rows that are newer than core's mark.
WITH all_trips AS (FROM core_trips UNION ALL FROM $newer_trips)
FROM (WITH core_trips AS (FROM all_trips) FROM $dim_date)
