-- Each listed type's share of trips against its share of the fleet.
WITH c AS (SELECT b.bike_type, b.fleet_size, (SELECT COUNT(*) FROM trips t WHERE t.bike_type = b.bike_type) AS n
           FROM bike_types b),
     s AS (SELECT bike_type, 100.0 * n / NULLIF(SUM(n) OVER (), 0) AS ts,
                  100.0 * fleet_size / NULLIF(SUM(fleet_size) OVER (), 0) AS fs FROM c)
SELECT bike_type, round_even(ts * 10, 0) / 10 AS trip_share_pct, round_even(fs * 10, 0) / 10 AS fleet_share_pct,
       round_even(ts / NULLIF(fs, 0) * 100, 0) / 100 AS usage_index
FROM s
