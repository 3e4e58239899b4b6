-- Trip count, mean and exact continuous percentiles of duration per bike type.
SELECT bike_type,
       COUNT(*) AS trips,
       ROUND(AVG(trip_duration_min), 1) AS avg_duration_min,
       quantile_cont(trip_duration_min, 0.5) AS median_duration,
       quantile_cont(trip_duration_min, 0.9) AS p90_duration,
       quantile_cont(trip_duration_min, 0.95) AS p95_duration
FROM trips GROUP BY bike_type
