-- E-bike departures per charging station by ward: departures are counted per station first, and a
-- charging station without any keeps its place with zero.
WITH departures AS (
    SELECT start_station_id AS station_id, COUNT(*) AS ebike_trips
    FROM trips
    WHERE bike_type = 'electric'
    GROUP BY start_station_id
), per_ward AS (
    SELECT ward, COUNT(DISTINCT station_id) AS charging_stations,
           CAST(SUM(COALESCE(ebike_trips, 0)) AS BIGINT) AS ebike_trips
    FROM stations LEFT JOIN departures USING (station_id)
    WHERE has_charging
    GROUP BY ward
)
SELECT ward, charging_stations, ebike_trips,
       CAST((2 * ebike_trips + charging_stations) // (2 * charging_stations) AS BIGINT) AS ebike_trips_per_station
FROM per_ward
