-- The price per minute is the slope between what distance leaves unexplained of fare and of time.
WITH timed AS (
    SELECT vendor_id, trip_distance AS miles, fare_amount::DOUBLE AS fare,
        (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS minutes
    FROM core_trips
    WHERE ratecode_id = 1 AND fare_amount > 0 AND trip_distance > 0 AND trip_distance <= 100
), leftovers AS (
    SELECT *,
        fare - miles * regr_slope(fare, miles) OVER vendor AS fare_left,
        minutes - miles * regr_slope(minutes, miles) OVER vendor AS minutes_left,
        regr_r2(minutes, miles) OVER vendor < 1 - 1e-12 AS is_solvable
    FROM timed
    WHERE minutes BETWEEN 1 AND 180
    WINDOW vendor AS (PARTITION BY vendor_id)
), by_minute AS (
    SELECT *,
        regr_slope(fare_left, minutes_left) FILTER (is_solvable) OVER (PARTITION BY vendor_id)
            AS per_minute
    FROM leftovers
)
SELECT vendor_id, count(*) AS trips,
    regr_intercept(fare - per_minute * minutes, miles) AS base_fare,
    regr_slope(fare - per_minute * minutes, miles) AS per_mile,
    per_minute,
    sqrt(abs(var_pop(fare - per_minute * minutes)
        * (1 - regr_r2(fare - per_minute * minutes, miles)))) AS rmse
FROM by_minute
GROUP BY vendor_id, per_minute
HAVING count(*) >= 30
