-- Scenarios valued on fractional bundles, rounded half away from zero.
WITH d AS (SELECT COUNT(DISTINCT CAST(trip_start_time AS DATE)) AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     r AS (SELECT b.*, c.n / NULLIF(b.fleet_size, 0) / NULLIF(d.days, 0) AS u
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d),
     l AS (SELECT a.scenario_id, r.*,
                  CAST(s.budget * a.budget_share AS DOUBLE)
                    / NULLIF(CAST(r.bikes_per_bundle * r.acquisition_cost + r.docks_per_bundle * r.dock_cost AS DOUBLE), 0) AS b,
                  round(CAST(s.budget * a.budget_share AS DECIMAL(38,8))
                    / CAST(r.bikes_per_bundle * r.acquisition_cost + r.docks_per_bundle * r.dock_cost AS DECIMAL(38,8)), 0) AS rb
           FROM allocations a JOIN scenarios s ON a.scenario_id = s.scenario_id AND s.budget IS NOT NULL
           JOIN r ON a.bike_type = r.bike_type),
     v AS (SELECT scenario_id, bike_type, u, rb * bikes_per_bundle AS units, rb * docks_per_bundle AS dock_units,
                  b * bikes_per_bundle * u * 365 * CAST(revenue_per_trip AS DOUBLE) AS revenue,
                  b * bikes_per_bundle * (CAST(annual_maint AS DOUBLE) + CAST(acquisition_cost AS DOUBLE) / lifespan_years)
                    + b * docks_per_bundle * CAST(dock_cost AS DOUBLE) / dock_lifespan_years AS cost
           FROM l),
     t AS (SELECT scenario_id,
                  SUM(units) FILTER (WHERE bike_type = 'classic') AS nc, SUM(units) FILTER (WHERE bike_type = 'electric') AS ne,
                  SUM(units) FILTER (WHERE bike_type NOT IN ('classic', 'electric')) AS no, SUM(dock_units) AS nd,
                  CASE WHEN COUNT(*) FILTER (WHERE u IS NULL) > 0 THEN NULL ELSE SUM(revenue) END AS rev, SUM(cost) AS cost
           FROM v GROUP BY 1)
SELECT t.scenario_id, s.scenario, CAST(COALESCE(nc, 0) AS BIGINT) AS n_classic, CAST(COALESCE(ne, 0) AS BIGINT) AS n_ebikes,
       CAST(COALESCE(no, 0) AS BIGINT) AS n_other, CAST(nd AS BIGINT) AS n_charging,
       round(rev, 0) AS year1_revenue, round(cost, 0) AS year1_cost, round(rev - cost, 0) AS year1_profit,
       round(100 * (rev - cost) / NULLIF(cost, 0), 1) AS roi_pct
FROM t JOIN scenarios s ON t.scenario_id = s.scenario_id
