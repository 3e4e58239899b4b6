-- Departures per calendar date and bike type.
SELECT CAST(trip_start_time AS DATE) AS trip_date, bike_type, COUNT(*) AS trips
FROM trips WHERE trip_start_time IS NOT NULL
GROUP BY 1, 2
