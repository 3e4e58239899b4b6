-- Trips between each pair of wards over the latest trip versions with known stations.
WITH latest AS (
    SELECT DISTINCT t.*, e.end_station_id,
           COALESCE(lower(trim(t.bike_type)) = 'electric', false) AS ebike
    FROM trips t
    JOIN (SELECT trip_id, max(received_at) AS received_at FROM trips GROUP BY trip_id) USING (trip_id, received_at)
    LEFT JOIN (SELECT DISTINCT trip_id, end_station_id FROM trip_ends) e USING (trip_id)
), wards AS (SELECT DISTINCT station_id, ward FROM stations)
SELECT a.ward AS from_ward, b.ward AS to_ward, count(*) AS trips, count(*) FILTER (WHERE ebike) AS ebike_trips,
       100.0::DOUBLE * count(*) FILTER (WHERE ebike) / count(*) AS ebike_share_pct,
       median(trip_duration_min) AS median_duration_min
FROM latest JOIN wards a ON a.station_id = start_station_id JOIN wards b ON b.station_id = end_station_id
GROUP BY 1, 2
