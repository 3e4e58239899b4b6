-- E-bike utilization ratio, both main types' rounded revenue per bike, most profitable scenario.
WITH d AS (SELECT date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     r AS (SELECT b.*, COALESCE(c.n, 0) / NULLIF(b.fleet_size, 0) / d.days AS u
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d),
     l AS (SELECT a.scenario_id, r.*,
                  CAST(CAST(CAST(s.budget * a.budget_share AS DECIMAL(38,8)) * 100000000 AS HUGEINT)
                       // NULLIF(CAST(CAST(r.bikes_per_bundle * r.acquisition_cost + r.docks_per_bundle * r.dock_cost AS DECIMAL(38,8)) * 100000000 AS HUGEINT), 0)
                       AS BIGINT) AS bundles
           FROM allocations a JOIN scenarios s ON a.scenario_id = s.scenario_id AND s.budget IS NOT NULL
           JOIN r ON a.bike_type = r.bike_type),
     v AS (SELECT scenario_id, bike_type, bundles * bikes_per_bundle AS bikes, bundles * docks_per_bundle AS docks,
                  bundles * bikes_per_bundle * u * 365 AS trips,
                  bundles * bikes_per_bundle * u * 365 * CAST(revenue_per_trip AS DOUBLE) AS revenue,
                  bundles * bikes_per_bundle * (CAST(annual_maint AS DOUBLE) + CAST(acquisition_cost AS DOUBLE) / lifespan_years)
                    + bundles * docks_per_bundle * (CAST(dock_cost AS DOUBLE) / dock_lifespan_years) AS cost,
                  bundles * bikes_per_bundle * acquisition_cost + bundles * docks_per_bundle * dock_cost AS capital
           FROM l),
     t AS (SELECT s.scenario_id, s.scenario, s.notes,
                  COALESCE(SUM(v.bikes) FILTER (WHERE v.bike_type = 'classic'), 0) AS n_classic,
                  COALESCE(SUM(v.bikes) FILTER (WHERE v.bike_type = 'electric'), 0) AS n_ebikes,
                  COALESCE(SUM(v.bikes) FILTER (WHERE v.bike_type NOT IN ('classic', 'electric')), 0) AS n_other,
                  COALESCE(SUM(v.docks), 0) AS n_charging_docks,
                  CAST(trunc(COALESCE(SUM(v.trips), 0)) AS BIGINT) AS total_new_trips_year,
                  round_even(COALESCE(SUM(v.revenue), 0), 0) AS year1_revenue,
                  round_even(COALESCE(SUM(v.cost), 0), 0) AS year1_cost,
                  round_even(COALESCE(SUM(v.revenue), 0) - COALESCE(SUM(v.cost), 0), 0) AS year1_profit,
                  CAST(COALESCE(SUM(v.capital), 0) AS DOUBLE) AS capital
           FROM scenarios s LEFT JOIN v ON s.scenario_id = v.scenario_id
           WHERE s.budget IS NOT NULL GROUP BY 1, 2, 3)
SELECT (SELECT MAX(u) FILTER (WHERE bike_type = 'electric') / NULLIF(MAX(u) FILTER (WHERE is_baseline), 0) FROM r) AS utilization_ratio,
       (SELECT round_even(u * 365 * CAST(revenue_per_trip AS DOUBLE), 0) FROM r WHERE bike_type = 'electric') AS ebike_annual_revenue,
       (SELECT round_even(u * 365 * CAST(revenue_per_trip AS DOUBLE), 0) FROM r WHERE bike_type = 'classic') AS classic_annual_revenue,
       (SELECT arg_max(scenario, (year1_profit, -scenario_id)) FROM t) AS recommended_scenario
