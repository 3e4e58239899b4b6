-- Classic and electric counts and e-bike share per rider segment (halves to even).
SELECT user_type, classic, electric,
       round_even(100.0 * electric / NULLIF(classic + electric, 0) * 10, 0) / 10 AS ebike_share_pct
FROM (SELECT user_type,
             COUNT(*) FILTER (WHERE bike_type = 'classic') AS classic,
             COUNT(*) FILTER (WHERE bike_type = 'electric') AS electric
      FROM trips WHERE user_type IS NOT NULL GROUP BY user_type)
