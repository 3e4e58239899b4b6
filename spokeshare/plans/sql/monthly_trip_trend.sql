-- Monthly trips of every listed type, gap months included, and the change on the month before.
WITH m AS (SELECT CAST(date_trunc('month', trip_start_time) AS DATE) AS month, bike_type, COUNT(*) AS n
           FROM trips WHERE trip_start_time IS NOT NULL GROUP BY 1, 2),
     months AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
     g AS (SELECT months.month, b.bike_type, COALESCE(m.n, 0) AS trips
           FROM months CROSS JOIN bike_types b LEFT JOIN m ON m.month = months.month AND m.bike_type = b.bike_type)
SELECT month, bike_type, trips, LAG(trips) OVER (PARTITION BY bike_type ORDER BY month) AS prev_trips,
       100.0 * (trips - LAG(trips) OVER (PARTITION BY bike_type ORDER BY month))
             / NULLIF(LAG(trips) OVER (PARTITION BY bike_type ORDER BY month), 0) AS change_pct
FROM g
