-- Capital per bike including its dock share, and the years one bike takes to repay it.
WITH d AS (SELECT date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     e AS (SELECT b.bike_type,
                  CAST(b.acquisition_cost AS DOUBLE) + CAST(b.dock_cost AS DOUBLE) * b.docks_per_bundle / b.bikes_per_bundle AS cap,
                  COALESCE(c.n, 0) / NULLIF(b.fleet_size, 0) / d.days * 365 * CAST(b.revenue_per_trip AS DOUBLE)
                  - (CAST(b.annual_maint AS DOUBLE) + CAST(b.acquisition_cost AS DOUBLE) / b.lifespan_years
                     + CAST(b.dock_cost AS DOUBLE) / b.dock_lifespan_years / b.bikes_per_bundle) AS profit
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d)
SELECT bike_type, cap AS capital_per_bike, profit AS annual_profit, CASE WHEN profit > 0 THEN cap / profit END AS payback_years FROM e
