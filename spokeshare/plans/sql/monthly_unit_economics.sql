-- Per-bike revenue, cost and profit per month, annualized from that month's utilization.
WITH t AS (SELECT CAST(date_trunc('month', trip_start_time) AS DATE) AS month, bike_type,
                  CAST(trip_start_time AS DATE) AS day FROM trips WHERE trip_start_time IS NOT NULL),
     md AS (SELECT month, COUNT(DISTINCT day) AS dates FROM t GROUP BY 1),
     mt AS (SELECT month, bike_type, COUNT(*) AS n FROM t GROUP BY 1, 2),
     g AS (SELECT md.month, b.*, COALESCE(mt.n, 0) / NULLIF(b.fleet_size, 0) / md.dates AS rate
           FROM md CROSS JOIN bike_types b LEFT JOIN mt ON mt.month = md.month AND mt.bike_type = b.bike_type),
     e AS (SELECT month, bike_type, rate, rate * 365 * CAST(revenue_per_trip AS DOUBLE) AS rev,
                  CAST(annual_maint AS DOUBLE) + CAST(acquisition_cost AS DOUBLE) / lifespan_years
                    + CAST(dock_cost AS DOUBLE) / dock_lifespan_years / bikes_per_bundle AS cost FROM g)
SELECT month, bike_type, rate AS trips_per_bike_per_day, rev AS annual_revenue, cost AS annual_total_cost,
       rev - cost AS annual_profit FROM e
