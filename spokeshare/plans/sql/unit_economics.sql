-- Annualized per-bike economics, each value rounded to a whole number with halves to even.
WITH d AS (SELECT date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS days FROM trips),
     c AS (SELECT bike_type, COUNT(*) AS n FROM trips GROUP BY bike_type),
     e AS (SELECT b.*, COALESCE(c.n, 0) / NULLIF(b.fleet_size, 0) / d.days * 365 AS tpy,
                  CAST(b.acquisition_cost AS DOUBLE) / b.lifespan_years AS amort,
                  CAST(b.dock_cost AS DOUBLE) / b.dock_lifespan_years / b.bikes_per_bundle AS infra
           FROM bike_types b LEFT JOIN c ON b.bike_type = c.bike_type CROSS JOIN d),
     f AS (SELECT *, tpy * CAST(revenue_per_trip AS DOUBLE) AS rev,
                  CAST(annual_maint AS DOUBLE) + amort + infra AS cost FROM e)
SELECT bike_type, round_even(tpy, 0) AS trips_per_year, CAST(revenue_per_trip AS DOUBLE) AS revenue_per_trip,
       round_even(rev, 0) AS annual_revenue, CAST(acquisition_cost AS DOUBLE) AS acquisition_cost,
       CAST(annual_maint AS DOUBLE) AS annual_maint, round_even(amort, 0) AS amortized_acq,
       round_even(infra, 0) AS infrastructure_share, round_even(cost, 0) AS annual_total_cost,
       round_even(rev - cost, 0) AS annual_profit, round_even(100 * (rev - cost) / cost, 0) AS roi_pct
FROM f
