-- Monthly bike-type mix of each rider segment.
SELECT CAST(date_trunc('month', trip_start_time) AS DATE) AS month, user_type, bike_type, COUNT(*) AS trips,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY CAST(date_trunc('month', trip_start_time) AS DATE), user_type) AS pct_of_user_type
FROM trips WHERE trip_start_time IS NOT NULL
GROUP BY 1, 2, 3
