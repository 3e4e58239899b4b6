-- Departures per station and hour of day, on average and on the busiest date, against its docks.
WITH latest AS (
    SELECT DISTINCT t.*, e.end_station_id,
           COALESCE(lower(trim(t.bike_type)) = 'electric', false) AS ebike
    FROM trips t
    JOIN (SELECT trip_id, max(received_at) AS received_at FROM trips GROUP BY trip_id) USING (trip_id, received_at)
    LEFT JOIN (SELECT DISTINCT trip_id, end_station_id FROM trip_ends) e USING (trip_id)
), daily AS (
    SELECT start_station_id AS station_id, CAST(trip_start_time AS DATE) AS day,
           CAST(hour(trip_start_time) AS INT) AS hour, count(*) AS n
    FROM latest WHERE trip_start_time IS NOT NULL GROUP BY ALL
)
SELECT station_id, hour, CAST(sum(n) AS BIGINT) AS departures, max(n) AS peak_departures, dock_count,
       sum(n) / (SELECT count(DISTINCT day) FROM daily) / nullif(dock_count, 0) AS avg_per_dock,
       max(n) / nullif(dock_count, 0) AS peak_per_dock
FROM daily SEMI JOIN stations USING (station_id) LEFT JOIN station_docks USING (station_id)
GROUP BY station_id, hour, dock_count
