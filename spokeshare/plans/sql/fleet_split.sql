-- Total fleet split by the default shares (electric 0.22, cargo 0.01); the baseline takes the rest.
WITH t AS (SELECT SUM(fleet_size) AS total FROM bike_types),
     s AS (SELECT * FROM (VALUES ('electric', 0.22), ('cargo', 0.01)) v(bike_type, share)),
     o AS (SELECT b.bike_type, b.is_baseline, t.total,
                  CASE WHEN b.is_baseline THEN NULL ELSE COALESCE(CAST(floor(t.total * s.share) AS BIGINT), 0) END AS f
           FROM bike_types b CROSS JOIN t LEFT JOIN s ON b.bike_type = s.bike_type)
SELECT bike_type, CASE WHEN is_baseline THEN total - (SELECT SUM(f) FROM o) ELSE f END AS fleet_size,
       CASE WHEN is_baseline THEN total - (SELECT SUM(f) FROM o) ELSE f END / total AS fleet_share
FROM o
