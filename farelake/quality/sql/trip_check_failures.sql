-- The failures of each check that is declared for a trip table, on core.
SELECT 'not_null' AS check_name, * FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE passenger_count)) FROM core_trips)
    ON COLUMNS(*) INTO NAME column_name VALUE failures)
UNION ALL SELECT 'non_zero', * FROM (
    UNPIVOT (SELECT count(CASE WHEN COLUMNS('itude') = 0 THEN 1 END) FROM core_trips) ON COLUMNS(*))
UNION ALL SELECT 'accepted_values', 'vendor_id', count(DISTINCT vendor_id)
    FROM core_trips WHERE vendor_id NOT IN (1, 2)
UNION ALL SELECT 'between', 'passenger_count', count(*)
    FROM core_trips WHERE passenger_count < 0 OR passenger_count > 9
UNION ALL SELECT 'time_order', '*', count(*)
    FROM core_trips WHERE tpep_dropoff_datetime < tpep_pickup_datetime
UNION ALL SELECT 'unique_combination', '*', count(*) FROM $check_repeated_trip_keys
