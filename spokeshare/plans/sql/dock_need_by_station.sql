-- Span of each station's balance of returns and departures on its busiest date, against its docks.
WITH latest AS (
    SELECT DISTINCT t.*, e.end_station_id,
           COALESCE(lower(trim(t.bike_type)) = 'electric', false) AS ebike
    FROM trips t
    JOIN (SELECT trip_id, max(received_at) AS received_at FROM trips GROUP BY trip_id) USING (trip_id, received_at)
    LEFT JOIN (SELECT DISTINCT trip_id, end_station_id FROM trip_ends) e USING (trip_id)
), events AS (
    SELECT trip_start_time AS moment, start_station_id AS station_id, -1 AS change, ebike FROM latest
    UNION ALL
    SELECT trip_end_time, end_station_id, 1, ebike FROM latest
), moments AS (
    SELECT station_id, CAST(moment AS DATE) AS day, moment, sum(change) AS change
    FROM events WHERE moment IS NOT NULL AND station_id IS NOT NULL GROUP BY ALL
), balances AS (
    SELECT station_id, day, sum(change) OVER (PARTITION BY station_id, day ORDER BY moment) AS balance FROM moments
), days AS (
    SELECT station_id, day, greatest(max(balance), 0) - least(min(balance), 0) AS need FROM balances GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY need DESC, day) AS place FROM days
)
SELECT s.station_id, d.dock_count, CAST(COALESCE(r.need, 0) AS BIGINT) AS peak_need,
       CASE WHEN r.need > 0 THEN r.day END AS peak_date,
       CASE WHEN d.dock_count IS NOT NULL THEN
           (SELECT count(*) FROM days x WHERE x.station_id = s.station_id AND x.need > d.dock_count) END AS days_short
FROM (SELECT DISTINCT station_id FROM stations) s
LEFT JOIN station_docks d USING (station_id) LEFT JOIN ranked r ON r.station_id = s.station_id AND r.place = 1
