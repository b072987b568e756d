WITH dates AS $dim_date,
growth AS $weekly_growth,
dimensions (table_name, column_name) AS (
    VALUES ('dim_date', 'date_id'), ('dim_location', 'location_id'),
        ('dim_payment_type', 'payment_type_id'), ('dim_vendor', 'vendor_id')
), repeated AS (
    SELECT table_name, id FROM $star_ids GROUP BY ALL HAVING count(*) > 1
), orphans AS (
    WITH staged_trips AS (FROM core_trips) FROM $check_orphan_facts
), outcomes AS (
    SELECT 'core_trips' AS table_name, * FROM $trip_check_failures
    UNION ALL SELECT 'staged_trips', *
        FROM (WITH core_trips AS (FROM staged_trips) FROM $trip_check_failures)
    UNION ALL SELECT 'dim_date', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (week_start_date, week_end_date))) FROM dates
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_location', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE location_id)) FROM $dim_location
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_payment_type', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM $dim_payment_type
    ) ON COLUMNS(*))
    UNION ALL SELECT 'dim_vendor', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(*)) FROM $dim_vendor
    ) ON COLUMNS(*))
    UNION ALL SELECT 'weekly_growth', 'not_null', * FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE wow_growth_rate)) FROM growth
    ) ON COLUMNS(*))
    UNION ALL SELECT table_name, 'unique', column_name, count(id)
        FROM dimensions LEFT JOIN repeated USING (table_name) GROUP BY ALL
    UNION ALL SELECT 'fact_trips', 'relationships', column_name, coalesce(sum(fact_rows), 0)::BIGINT
        FROM dimensions LEFT JOIN orphans ON dimension = table_name GROUP BY ALL
    UNION ALL SELECT 'weekly_growth', 'relationships', 'week_start_date', count(week_start_date)
        FROM growth ANTI JOIN dates USING (week_start_date)
)
SELECT *, failures = 0 AS passed FROM outcomes
