WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
rides AS (
  SELECT bike_id, start_station_id AS to_station_id, lower(trim(bike_type)) = 'electric' AS electric,
         lag(end_station_id) OVER (PARTITION BY bike_id ORDER BY trip_start_time, trip_id) AS from_station_id
  FROM latest JOIN (SELECT DISTINCT * FROM trip_bikes) USING (trip_id) LEFT JOIN (SELECT DISTINCT * FROM trip_ends) USING (trip_id)
  WHERE trip_start_time IS NOT NULL AND bike_id IS NOT NULL)
SELECT from_station_id, to_station_id, count(*) AS moves, count(*) FILTER (electric) AS ebike_moves
FROM rides
WHERE from_station_id <> to_station_id AND from_station_id IN (SELECT station_id FROM stations) AND to_station_id IN (SELECT station_id FROM stations)
GROUP BY ALL
