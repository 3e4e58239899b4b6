-- Departures per ISO day of week and bike type, share of the type, mean per active date.
WITH d AS (SELECT CAST(trip_start_time AS DATE) AS day, bike_type, COUNT(*) AS n
           FROM trips WHERE trip_start_time IS NOT NULL GROUP BY 1, 2),
     w AS (SELECT CAST(isodow(day) AS INTEGER) AS weekday, bike_type, SUM(n) AS trips, COUNT(*) AS dates FROM d GROUP BY 1, 2)
SELECT weekday, bike_type, CAST(trips AS BIGINT) AS trips,
       100.0 * trips / SUM(trips) OVER (PARTITION BY bike_type) AS share_pct,
       trips / dates AS avg_per_date
FROM w
