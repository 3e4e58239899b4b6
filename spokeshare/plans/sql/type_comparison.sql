-- Each per-bike metric of every listed type as a multiple of the baseline type's.
WITH d AS (SELECT date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     e AS (SELECT b.bike_type, b.is_baseline, COALESCE(c.n, 0) / NULLIF(b.fleet_size, 0) / d.days AS u,
                  CAST(b.revenue_per_trip AS DOUBLE) AS rpt,
                  CAST(b.annual_maint AS DOUBLE) + CAST(b.acquisition_cost AS DOUBLE) / b.lifespan_years
                    + CAST(b.dock_cost AS DOUBLE) / b.dock_lifespan_years / b.bikes_per_bundle AS cost
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d),
     m AS (SELECT bike_type, is_baseline, metric, value FROM (
             SELECT bike_type, is_baseline, u, u * 365 AS tpy, u * 365 * rpt AS rev, cost,
                    u * 365 * rpt - cost AS profit, 100 * (u * 365 * rpt - cost) / cost AS roi FROM e)
           UNPIVOT (value FOR metric IN (u AS 'trips_per_bike_per_day', tpy AS 'trips_per_year', rev AS 'annual_revenue',
                                         cost AS 'annual_total_cost', profit AS 'annual_profit', roi AS 'roi_pct')))
SELECT m.bike_type, m.metric, m.value, b.value AS baseline_value,
       CASE WHEN m.metric <> 'roi_pct' THEN round_even(m.value / NULLIF(b.value, 0) * 100, 0) / 100 END AS ratio
FROM m LEFT JOIN (SELECT metric, value FROM m WHERE is_baseline) b ON m.metric = b.metric
