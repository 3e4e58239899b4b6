-- Every inconsistency in the assumption and scenario tables.
SELECT 'bike_types' AS table_name, '*' AS item, 'baseline_count' AS problem
FROM bike_types HAVING COUNT(*) FILTER (WHERE is_baseline) <> 1
UNION SELECT 'bike_types', bike_type, 'zero_fleet' FROM bike_types WHERE fleet_size <= 0
UNION SELECT 'scenarios', CAST(scenario_id AS VARCHAR), 'no_budget' FROM scenarios WHERE budget IS NULL
UNION SELECT 'scenarios', CAST(scenario_id AS VARCHAR), 'no_allocations' FROM scenarios
      WHERE scenario_id NOT IN (SELECT scenario_id FROM allocations WHERE scenario_id IS NOT NULL)
UNION SELECT 'scenarios', CAST(s.scenario_id AS VARCHAR), 'over_allocated' FROM scenarios s
      JOIN allocations a ON a.scenario_id = s.scenario_id GROUP BY s.scenario_id HAVING SUM(a.budget_share) > 1
UNION SELECT 'allocations', CAST(scenario_id AS VARCHAR) || ':' || bike_type, 'unknown_bike_type' FROM allocations
      WHERE bike_type NOT IN (SELECT bike_type FROM bike_types)
UNION SELECT 'allocations', CAST(scenario_id AS VARCHAR) || ':' || bike_type, 'unknown_scenario' FROM allocations
      WHERE scenario_id NOT IN (SELECT scenario_id FROM scenarios WHERE scenario_id IS NOT NULL)
