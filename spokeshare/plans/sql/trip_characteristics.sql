-- Median, 90th percentile and mean duration per non-null bike type, one place, halves to even.
SELECT bike_type,
       round_even(quantile_cont(trip_duration_min, 0.5) * 10, 0) / 10 AS median_duration_min,
       round_even(quantile_cont(trip_duration_min, 0.9) * 10, 0) / 10 AS p90_duration_min,
       round_even(AVG(trip_duration_min) * 10, 0) / 10 AS mean_duration_min
FROM trips WHERE bike_type IS NOT NULL GROUP BY 1
