-- Exact repeats and superseded versions in the trip feed and the station register.
SELECT 'trips' AS table_name, COUNT(*) AS records,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trips)) AS distinct_records,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trips)) AS exact_repeats,
       COUNT(DISTINCT trip_id) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trips)) - COUNT(DISTINCT trip_id) AS superseded
FROM trips
UNION ALL
SELECT 'stations', COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stations)),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stations)),
       COUNT(DISTINCT station_id),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM stations)) - COUNT(DISTINCT station_id)
FROM stations
