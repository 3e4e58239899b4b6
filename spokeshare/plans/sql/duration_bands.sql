-- Trips per bike type and duration band, and the band's share of the type's timed trips.
SELECT bike_type, band, COUNT(*) AS trips,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY bike_type) AS share_pct
FROM (SELECT bike_type,
             CASE WHEN trip_duration_min < 0 THEN 'negative'
                  WHEN trip_duration_min < 10 THEN '0-10'
                  WHEN trip_duration_min < 20 THEN '10-20'
                  WHEN trip_duration_min < 30 THEN '20-30'
                  WHEN trip_duration_min < 60 THEN '30-60'
                  ELSE '60+' END AS band
      FROM trips WHERE trip_duration_min IS NOT NULL)
GROUP BY 1, 2
