WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
rides AS (SELECT * FROM latest WHERE trip_start_time IS NOT NULL),
last_trips AS (
  SELECT *, CASE WHEN trip_end_time >= trip_start_time THEN trip_end_time ELSE trip_start_time END AS last_used_at
  FROM rides JOIN (SELECT DISTINCT * FROM trip_bikes WHERE bike_id IS NOT NULL) USING (trip_id)
  QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY trip_start_time DESC, trip_id DESC) = 1)
SELECT bike_id, bike_type, l.trip_id AS last_trip_id, last_used_at, end_station_id AS last_station_id, date_sub('day', last_used_at, t) AS idle_days
FROM last_trips l CROSS JOIN (SELECT max(trip_start_time) AS t FROM rides) LEFT JOIN (SELECT DISTINCT * FROM trip_ends) e ON e.trip_id = l.trip_id
WHERE last_used_at <= t - INTERVAL 168 HOUR
