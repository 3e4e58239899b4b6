-- Modelled revenue per rider segment and listed type, and its share of the segment's revenue.
WITH r AS (SELECT t.user_type, t.bike_type, COUNT(*) AS trips, b.revenue_per_trip,
                  COUNT(*) * b.revenue_per_trip AS revenue
           FROM trips t JOIN bike_types b ON t.bike_type = b.bike_type
           GROUP BY 1, 2, 4)
SELECT user_type, bike_type, trips, CAST(revenue_per_trip AS DOUBLE) AS revenue_per_trip,
       CAST(revenue AS DOUBLE) AS revenue,
       100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY user_type) AS DOUBLE) AS revenue_share_pct
FROM r
