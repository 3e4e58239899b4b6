-- The ten stations without charging that have the most e-bike departures.
WITH st AS (SELECT DISTINCT station_id, ward, has_charging FROM stations),
     c AS (SELECT st.station_id, st.ward,
                  (SELECT COUNT(*) FROM trips t WHERE t.start_station_id = st.station_id AND t.bike_type = 'electric') AS ebike_trips
           FROM st WHERE st.has_charging = false)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ebike_trips DESC, station_id) AS INTEGER) AS rank, station_id, ward, ebike_trips
FROM c ORDER BY ebike_trips DESC, station_id LIMIT 10
