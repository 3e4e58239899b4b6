-- Wards ranked by e-bike departures per charging station, wards without chargers first.
WITH st AS (SELECT DISTINCT * FROM stations),
     w AS (SELECT st.ward,
                  SUM((SELECT COUNT(*) FROM trips t WHERE t.start_station_id = st.station_id AND t.bike_type = 'electric')) AS ebike_trips,
                  COUNT(*) FILTER (WHERE st.has_charging) AS charging_stations
           FROM st GROUP BY st.ward)
SELECT ward, CAST(ebike_trips AS BIGINT) AS ebike_trips, charging_stations,
       ebike_trips / NULLIF(charging_stations, 0) AS ebike_trips_per_charger,
       CAST(ROW_NUMBER() OVER (ORDER BY charging_stations > 0,
                                       CASE WHEN charging_stations = 0 THEN ebike_trips END DESC NULLS LAST,
                                       ebike_trips / NULLIF(charging_stations, 0) DESC NULLS LAST,
                                       ward COLLATE "C" NULLS LAST) AS INTEGER) AS gap_rank
FROM w
