-- The fifteen wards with the highest rounded e-bike share, ties by ward text.
WITH w AS (
  SELECT ward, classic + electric AS total,
         round_even(100.0 * electric / NULLIF(classic + electric, 0) * 10, 0) / 10 AS share
  FROM (SELECT s.ward,
               COUNT(*) FILTER (WHERE t.bike_type = 'classic') AS classic,
               COUNT(*) FILTER (WHERE t.bike_type = 'electric') AS electric
        FROM trips t JOIN stations s ON t.start_station_id = s.station_id
        WHERE s.ward IS NOT NULL GROUP BY s.ward))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY share DESC, ward COLLATE "C") AS INTEGER) AS rank,
       ward, substr(ward, 1, 20) AS label, share AS ebike_share_pct, total
FROM w WHERE share IS NOT NULL
ORDER BY share DESC, ward COLLATE "C" LIMIT 15
