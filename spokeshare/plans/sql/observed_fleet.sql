WITH latest AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
rides AS (
  SELECT bike_id, CAST(trip_start_time AS DATE) AS day, lower(trim(bike_type)) AS named
  FROM latest JOIN (SELECT DISTINCT * FROM trip_bikes WHERE bike_id IS NOT NULL) USING (trip_id) WHERE trip_start_time IS NOT NULL),
typed AS (
  SELECT bike_id, b.bike_type FROM rides JOIN bike_types b ON named = lower(trim(b.bike_type)) GROUP BY bike_id, b.bike_type
  QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY count(*) DESC, b.bike_type) = 1),
served AS (
  SELECT bike_id, bike_type, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM rides JOIN typed USING (bike_id) GROUP BY bike_id, bike_type),
service AS (SELECT date_trunc('month', day) AS month, bike_type, count(DISTINCT bike_id) AS bikes, count(*) AS days FROM served GROUP BY ALL),
made AS (SELECT date_trunc('month', day) AS month, bike_type, count(*) AS trips FROM rides JOIN typed USING (bike_id) GROUP BY ALL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS month FROM rides)
SELECT CAST(m.month AS DATE) AS month, b.bike_type, b.fleet_size, coalesce(bikes, 0), coalesce(days, 0), coalesce(trips, 0), trips / nullif(days, 0)
FROM months m CROSS JOIN bike_types b
LEFT JOIN service s ON s.month = m.month AND s.bike_type = b.bike_type LEFT JOIN made t ON t.month = m.month AND t.bike_type = b.bike_type
