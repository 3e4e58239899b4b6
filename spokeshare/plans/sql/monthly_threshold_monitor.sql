-- Months in which a watched metric of a bike type crosses its alert threshold.
WITH t AS (SELECT CAST(date_trunc('month', trip_start_time) AS DATE) AS month, bike_type,
                  CAST(trip_start_time AS DATE) AS day FROM trips WHERE trip_start_time IS NOT NULL),
     months AS (SELECT DISTINCT month FROM t),
     mt AS (SELECT month, bike_type, COUNT(*) AS n, COUNT(DISTINCT day) AS dates FROM t GROUP BY 1, 2),
     v AS (SELECT m.month, r.rule_id, r.bike_type, r.metric, r.direction, r.threshold,
                  CASE r.metric
                    WHEN 'revenue_per_trip' THEN CAST(b.revenue_per_trip AS DOUBLE)
                    WHEN 'dock_cost' THEN CAST(b.dock_cost AS DOUBLE)
                    WHEN 'trips_per_bike_per_day' THEN mt.n / NULLIF(b.fleet_size, 0) / mt.dates
                  END AS value
           FROM months m CROSS JOIN alert_rules r
           LEFT JOIN bike_types b ON b.bike_type = r.bike_type
           LEFT JOIN mt ON mt.month = m.month AND mt.bike_type = r.bike_type)
SELECT month, rule_id, bike_type, metric, value, threshold,
       COALESCE(CASE direction WHEN 'below' THEN value < threshold WHEN 'above' THEN value > threshold END, false) AS breached
FROM v
