-- Daily e-bike departure load at each charging station, idle stations included.
WITH cs AS (SELECT DISTINCT station_id, ward FROM stations WHERE has_charging),
     d AS (SELECT start_station_id, CAST(trip_start_time AS DATE) AS day, COUNT(*) AS n
           FROM trips WHERE bike_type = 'electric' AND trip_start_time IS NOT NULL GROUP BY 1, 2),
     p AS (SELECT start_station_id, SUM(n) AS ebike_trips, COUNT(*) AS active_days,
                  arg_min(day, (-n, day)) AS peak_day, MAX(n) AS peak_trips FROM d GROUP BY 1)
SELECT cs.station_id, cs.ward, COALESCE(p.ebike_trips, 0) AS ebike_trips, COALESCE(p.active_days, 0) AS active_days,
       p.ebike_trips / NULLIF(p.active_days, 0) AS avg_per_active_day, p.peak_day, COALESCE(p.peak_trips, 0) AS peak_trips
FROM cs LEFT JOIN p ON cs.station_id = p.start_station_id
