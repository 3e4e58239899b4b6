-- Trips per hour of day and type, share of the type's trips and mean per active date.
WITH t AS (SELECT * FROM trips WHERE trip_start_time IS NOT NULL)
SELECT CAST(hour(trip_start_time) AS INTEGER) AS hour, bike_type, COUNT(*) AS trips,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM t t2 WHERE t2.bike_type IS NOT DISTINCT FROM t.bike_type) AS share_pct,
       COUNT(*) / (SELECT COUNT(DISTINCT CAST(trip_start_time AS DATE)) FROM t t3
                   WHERE t3.bike_type IS NOT DISTINCT FROM t.bike_type) AS avg_per_day
FROM t GROUP BY 1, 2
