-- Classic, electric and total departures and e-bike share per ward (halves to even).
SELECT ward, classic, electric, classic + electric AS total,
       round_even(100.0 * electric / NULLIF(classic + electric, 0) * 10, 0) / 10 AS ebike_share_pct
FROM (SELECT s.ward,
             COUNT(*) FILTER (WHERE t.bike_type = 'classic') AS classic,
             COUNT(*) FILTER (WHERE t.bike_type = 'electric') AS electric
      FROM trips t JOIN stations s ON t.start_station_id = s.station_id
      WHERE s.ward IS NOT NULL GROUP BY s.ward)
