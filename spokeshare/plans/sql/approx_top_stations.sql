-- Departure stations holding at least one percent of all departures, with their counts.
SELECT start_station_id, COUNT(*) AS est_trips
FROM trips WHERE start_station_id IS NOT NULL
GROUP BY 1
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM trips)
