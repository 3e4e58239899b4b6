-- Trips per bike per day over the dates each type was ridden, rounded half away from zero.
SELECT t.bike_type,
       b.fleet_size,
       t.total_trips,
       t.active_days,
       CAST(((2 * t.total_trips * 100 + b.fleet_size * t.active_days)
             // NULLIF(2 * b.fleet_size * t.active_days, 0)) AS DOUBLE) / 100 AS trips_per_bike_per_day
FROM (SELECT bike_type, COUNT(*) AS total_trips,
             COUNT(DISTINCT CAST(trip_start_time AS DATE)) AS active_days
      FROM trips GROUP BY bike_type) t
JOIN bike_types b ON t.bike_type = b.bike_type
