-- Clean deliveries as a first build makes them, with no passenger counts to go by.
WITH staged_trips AS (SELECT NULL::DOUBLE AS passenger_count)
FROM $clean_deliveries
