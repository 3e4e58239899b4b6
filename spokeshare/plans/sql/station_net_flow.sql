-- Departures and arrivals per date and station over the latest trip versions.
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
)
SELECT CAST(moment AS DATE) AS flow_date, station_id,
       count(*) FILTER (WHERE change = -1) AS departures, count(*) FILTER (WHERE change = 1) AS arrivals,
       CAST(sum(change) AS BIGINT) AS net_flow,
       count(*) FILTER (WHERE change = -1 AND ebike) AS ebike_departures,
       count(*) FILTER (WHERE change = 1 AND ebike) AS ebike_arrivals,
       CAST(COALESCE(sum(change) FILTER (WHERE ebike), 0) AS BIGINT) AS ebike_net_flow
FROM events GROUP BY 1, 2
