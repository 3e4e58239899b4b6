-- Late records per month of trip start (more than 24 hours after start or end).
SELECT CAST(date_trunc('month', trip_start_time) AS DATE) AS month,
       COUNT(*) AS records,
       COUNT(*) FILTER (WHERE received_at > greatest(trip_start_time, coalesce(trip_end_time, trip_start_time)) + INTERVAL 24 HOUR) AS late_records,
       100.0 * COUNT(*) FILTER (WHERE received_at > greatest(trip_start_time, coalesce(trip_end_time, trip_start_time)) + INTERVAL 24 HOUR) / COUNT(*) AS late_pct,
       MAX(epoch_us(received_at) - epoch_us(greatest(trip_start_time, coalesce(trip_end_time, trip_start_time)))) / 3600e6 AS max_delay_hours
FROM trips WHERE trip_start_time IS NOT NULL
GROUP BY 1
