-- Departure station ids unknown to the register, NULL ids as one row.
SELECT start_station_id, COUNT(*) AS trips,
       MIN(trip_start_time) AS first_start, MAX(trip_start_time) AS last_start
FROM trips
WHERE start_station_id IS NULL
   OR start_station_id NOT IN (SELECT station_id FROM stations)
GROUP BY start_station_id
