-- E-bike share of departures by ward and area type over trips paired with station rows.
SELECT ward, area_type, ebike_trips, classic_trips, total_trips,
       CAST((2 * ebike_trips * 1000 + total_trips) // (2 * total_trips) AS DOUBLE) / 10 AS ebike_share_pct
FROM (SELECT s.ward, s.area_type,
             COUNT(*) FILTER (WHERE t.bike_type = 'electric') AS ebike_trips,
             COUNT(*) FILTER (WHERE t.bike_type = 'classic') AS classic_trips,
             COUNT(*) AS total_trips
      FROM trips t JOIN stations s ON t.start_station_id = s.station_id
      GROUP BY s.ward, s.area_type)
