-- Exact duration mean, median and 90th percentile per rider segment and bike type.
SELECT user_type, bike_type, COUNT(*) AS trips, AVG(trip_duration_min) AS mean_duration,
       quantile_cont(trip_duration_min, 0.5) AS median_duration,
       quantile_cont(trip_duration_min, 0.9) AS p90_duration
FROM trips GROUP BY 1, 2
