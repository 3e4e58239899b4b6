-- E-bike share of departures per ward and month over trips matched to distinct stations.
WITH st AS (SELECT DISTINCT station_id, ward FROM stations)
SELECT st.ward, CAST(date_trunc('month', t.trip_start_time) AS DATE) AS month,
       COUNT(*) FILTER (WHERE t.bike_type = 'classic') AS classic,
       COUNT(*) FILTER (WHERE t.bike_type = 'electric') AS electric,
       COUNT(*) AS total,
       100.0 * COUNT(*) FILTER (WHERE t.bike_type = 'electric') / COUNT(*) AS ebike_share_pct
FROM trips t JOIN st ON t.start_station_id = st.station_id
WHERE t.trip_start_time IS NOT NULL
GROUP BY 1, 2
