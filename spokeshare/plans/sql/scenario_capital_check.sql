-- Whole-unit capital of each funded scenario against its budget.
WITH l AS (SELECT a.scenario_id,
                  CAST(CAST(CAST(s.budget * a.budget_share AS DECIMAL(38,8)) * 100000000 AS HUGEINT)
                       // NULLIF(CAST(CAST(b.bikes_per_bundle * b.acquisition_cost + b.docks_per_bundle * b.dock_cost AS DECIMAL(38,8)) * 100000000 AS HUGEINT), 0)
                       AS BIGINT) AS bundles, b.*
           FROM allocations a JOIN scenarios s ON a.scenario_id = s.scenario_id
           JOIN bike_types b ON a.bike_type = b.bike_type),
     cap AS (SELECT scenario_id, SUM(bundles * bikes_per_bundle * acquisition_cost + bundles * docks_per_bundle * dock_cost) AS capital
             FROM l GROUP BY 1),
     sh AS (SELECT scenario_id, SUM(budget_share) AS share_total FROM allocations GROUP BY 1)
SELECT s.scenario_id, CAST(s.budget AS DOUBLE) AS budget, CAST(COALESCE(sh.share_total, 0) AS DOUBLE) AS share_total,
       CAST(COALESCE(cap.capital, 0) AS DOUBLE) AS capital,
       CAST(s.budget - COALESCE(cap.capital, 0) AS DOUBLE) AS leftover,
       COALESCE(cap.capital, 0) > s.budget AS over_budget
FROM scenarios s LEFT JOIN sh ON s.scenario_id = sh.scenario_id LEFT JOIN cap ON s.scenario_id = cap.scenario_id
WHERE s.budget IS NOT NULL
