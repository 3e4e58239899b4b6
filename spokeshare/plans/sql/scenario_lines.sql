-- Funded allocation lines as whole bundles, valued on elapsed-day utilization.
WITH d AS (SELECT date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     r AS (SELECT b.*, COALESCE(c.n, 0) / NULLIF(b.fleet_size, 0) / d.days AS u
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d),
     l AS (SELECT a.scenario_id, r.*,
                  CAST(CAST(CAST(s.budget * a.budget_share AS DECIMAL(38,8)) * 100000000 AS HUGEINT)
                       // NULLIF(CAST(CAST(r.bikes_per_bundle * r.acquisition_cost + r.docks_per_bundle * r.dock_cost AS DECIMAL(38,8)) * 100000000 AS HUGEINT), 0)
                       AS BIGINT) AS bundles
           FROM allocations a JOIN scenarios s ON a.scenario_id = s.scenario_id AND s.budget IS NOT NULL
           JOIN r ON a.bike_type = r.bike_type)
SELECT scenario_id, bike_type, bundles * bikes_per_bundle AS bikes, bundles * docks_per_bundle AS docks,
       bundles * bikes_per_bundle * u * 365 AS trips,
       bundles * bikes_per_bundle * u * 365 * CAST(revenue_per_trip AS DOUBLE) AS revenue,
       bundles * bikes_per_bundle * (CAST(annual_maint AS DOUBLE) + CAST(acquisition_cost AS DOUBLE) / lifespan_years)
         + bundles * docks_per_bundle * (CAST(dock_cost AS DOUBLE) / dock_lifespan_years) AS cost,
       CAST(bundles * bikes_per_bundle * acquisition_cost AS DOUBLE) AS bike_capital,
       CAST(bundles * docks_per_bundle * dock_cost AS DOUBLE) AS dock_capital
FROM l
