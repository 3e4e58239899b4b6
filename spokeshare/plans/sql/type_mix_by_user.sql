-- Each bike type's share of a rider segment's trips, rounded half away from zero.
SELECT user_type, bike_type, trips,
       CAST((2 * trips * 1000 + seg) // (2 * seg) AS DOUBLE) / 10 AS pct_of_user_type
FROM (SELECT user_type, bike_type, COUNT(*) AS trips,
             SUM(COUNT(*)) OVER (PARTITION BY user_type) AS seg
      FROM trips GROUP BY user_type, bike_type)
