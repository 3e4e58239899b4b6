-- Departures and e-bike departures per distinct station, idle stations included.
WITH st AS (SELECT DISTINCT station_id, ward, has_charging FROM stations),
     c AS (SELECT start_station_id, COUNT(*) AS trips,
                  COUNT(*) FILTER (WHERE bike_type = 'electric') AS ebike_trips
           FROM trips GROUP BY 1)
SELECT st.station_id, st.ward, st.has_charging,
       COALESCE(c.trips, 0) AS trips, COALESCE(c.ebike_trips, 0) AS ebike_trips,
       100.0 * c.ebike_trips / NULLIF(c.trips, 0) AS ebike_share_pct
FROM st LEFT JOIN c ON st.station_id = c.start_station_id
