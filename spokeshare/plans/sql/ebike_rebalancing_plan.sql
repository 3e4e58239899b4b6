-- Bike by bike: the k-th surplus e-bike of a date goes to the k-th missing one.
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
), gains AS (
    SELECT CAST(moment AS DATE) AS move_date, station_id, CAST(sum(change) AS BIGINT) AS gain
    FROM events SEMI JOIN stations USING (station_id) WHERE ebike AND moment IS NOT NULL GROUP BY 1, 2
), bikes AS (
    SELECT move_date, station_id, gain > 0 AS surplus,
           row_number() OVER (PARTITION BY move_date, gain > 0 ORDER BY abs(gain) DESC, station_id, k) AS place
    FROM (SELECT *, unnest(range(abs(gain))) AS k FROM gains WHERE gain <> 0)
)
SELECT move_date, a.station_id AS from_station_id, b.station_id AS to_station_id, count(*) AS bikes
FROM bikes a JOIN bikes b USING (move_date, place) WHERE a.surplus AND NOT b.surplus GROUP BY 1, 2, 3
