-- Revenue per month and listed type (2 places) and its share of the month (1 place), halves up.
WITH c AS (SELECT CAST(date_trunc('month', t.trip_start_time) AS DATE) AS month, t.bike_type,
                  COUNT(*) AS trips, CAST(COUNT(*) * b.revenue_per_trip * 100 AS BIGINT) AS cents
           FROM trips t JOIN bike_types b ON t.bike_type = b.bike_type
           GROUP BY 1, 2, b.revenue_per_trip)
SELECT month, bike_type, trips, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST((2 * cents * 1000 + SUM(cents) OVER (PARTITION BY month))
            // (2 * SUM(cents) OVER (PARTITION BY month)) AS DOUBLE) / 10 AS revenue_share_pct
FROM c
