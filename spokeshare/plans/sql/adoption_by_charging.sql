-- E-bike share and charging coverage by area type and whether the ward has any charging.
WITH st AS (SELECT DISTINCT * FROM stations),
     wf AS (SELECT ward, bool_or(COALESCE(has_charging, false)) AS ward_has_charging FROM st GROUP BY ward),
     c AS (SELECT start_station_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE bike_type = 'electric') AS e FROM trips GROUP BY 1),
     j AS (SELECT st.*, wf.ward_has_charging, COALESCE(c.n, 0) AS n, COALESCE(c.e, 0) AS e
           FROM st JOIN wf ON st.ward IS NOT DISTINCT FROM wf.ward LEFT JOIN c ON st.station_id = c.start_station_id)
SELECT area_type, ward_has_charging, COUNT(*) AS stations, COUNT(*) FILTER (WHERE has_charging) AS charging_stations,
       SUM(n) AS total_trips, SUM(e) AS ebike_trips,
       CAST((2 * SUM(e) * 1000 + SUM(n)) // NULLIF(2 * SUM(n), 0) AS DOUBLE) / 10 AS ebike_share_pct
FROM j GROUP BY 1, 2
