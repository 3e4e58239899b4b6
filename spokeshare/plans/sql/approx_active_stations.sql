-- Distinct departure stations and matched trips per ward and month.
WITH st AS (SELECT DISTINCT station_id, ward FROM stations)
SELECT st.ward, CAST(date_trunc('month', t.trip_start_time) AS DATE) AS month, COUNT(*) AS trips,
       COUNT(DISTINCT t.start_station_id) AS active_stations
FROM trips t JOIN st ON t.start_station_id = st.station_id
WHERE t.trip_start_time IS NOT NULL GROUP BY 1, 2
