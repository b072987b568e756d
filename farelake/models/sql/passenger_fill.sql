-- The count that replaces zero passengers.
SELECT round(avg(passenger_count)::DECIMAL(28, 10), 1)::DOUBLE
FROM staged_trips
WHERE passenger_count > 0
