WITH texts AS (
    FROM (SELECT * EXCLUDE (tpep_pickup_datetime, tpep_dropoff_datetime) FROM raw_trips)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE created_timestamp)))
), tallies AS (
    SELECT created_timestamp, column_name, text, count(*) AS uses FROM texts GROUP BY ALL
)
SELECT created_timestamp, column_name,
    sum(uses)::BIGINT AS row_count,
    coalesce(max(uses) FILTER (text IS NULL), 0) AS null_count,
    count(text) AS distinct_values,
    max(length(text))::INT AS max_length,
    first(text ORDER BY uses DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(uses) FILTER (text IS NOT NULL), 0) AS top_count
FROM tallies
GROUP BY ALL
