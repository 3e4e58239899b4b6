-- Busiest date per type (earliest on a tie), its count and mean trips per active date.
WITH d AS (SELECT bike_type, CAST(trip_start_time AS DATE) AS day, COUNT(*) AS n
           FROM trips WHERE trip_start_time IS NOT NULL GROUP BY 1, 2)
SELECT bike_type, arg_min(day, (-n, day)) AS peak_date, MAX(n) AS peak_trips,
       SUM(n) / COUNT(*) AS mean_daily_trips
FROM d GROUP BY bike_type
