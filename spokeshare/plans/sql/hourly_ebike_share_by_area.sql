-- E-bike share of departures per area type and hour of day, over trips matched to a station
-- (one register row per station), and the hour's share of the area type's e-bike departures.
SELECT area_type, hour, total_trips, ebike_trips,
       CAST((2 * ebike_trips * 1000 + total_trips) // (2 * total_trips) AS DOUBLE) / 10 AS ebike_share_pct,
       CAST((2 * ebike_trips * 1000 + area_ebike) // NULLIF(2 * area_ebike, 0) AS DOUBLE) / 10 AS pct_of_area_ebike
FROM (SELECT *, SUM(ebike_trips) OVER (PARTITION BY area_type) AS area_ebike
      FROM (SELECT s.area_type, hour(t.trip_start_time) AS hour,
                   COUNT(*) AS total_trips,
                   COUNT(*) FILTER (WHERE t.bike_type = 'electric') AS ebike_trips
            FROM trips t
            JOIN (SELECT DISTINCT station_id, area_type FROM stations) s
              ON t.start_station_id = s.station_id
            WHERE t.trip_start_time IS NOT NULL
            GROUP BY s.area_type, hour(t.trip_start_time)))
