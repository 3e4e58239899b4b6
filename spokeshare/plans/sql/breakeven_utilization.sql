-- Trips per bike per day each type needs to cover its annual cost, against its current rate.
WITH d AS (SELECT date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     r AS (SELECT b.bike_type, COALESCE(c.n, 0) / NULLIF(b.fleet_size, 0) / d.days AS cur,
                  (CAST(b.annual_maint AS DOUBLE) + CAST(b.acquisition_cost AS DOUBLE) / b.lifespan_years
                   + CAST(b.dock_cost AS DOUBLE) / b.dock_lifespan_years / b.bikes_per_bundle)
                  / NULLIF(365 * CAST(b.revenue_per_trip AS DOUBLE), 0) AS be
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d)
SELECT bike_type, cur AS current_rate, be AS breakeven_rate, 100 * (cur - be) / NULLIF(be, 0) AS headroom_pct FROM r
