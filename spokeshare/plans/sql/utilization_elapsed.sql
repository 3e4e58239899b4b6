-- Trips per bike per elapsed day for every listed type, and its ratio to the baseline type.
WITH d AS (SELECT date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     r AS (SELECT b.bike_type, b.fleet_size, b.is_baseline, COALESCE(c.n, 0) AS total_trips,
                  COALESCE(c.n, 0) / NULLIF(b.fleet_size, 0) / NULLIF(d.days, 0) AS u
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d)
SELECT bike_type, fleet_size, total_trips, u AS trips_per_bike_per_day,
       u / NULLIF((SELECT u FROM r WHERE is_baseline), 0) AS utilization_ratio
FROM r
