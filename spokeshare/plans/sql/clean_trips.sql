-- Latest version per trip, text normalized, invalid records removed.
WITH latest AS (SELECT DISTINCT * FROM trips
                QUALIFY received_at = MAX(received_at) OVER (PARTITION BY trip_id)),
     n AS (SELECT trip_id, trip_start_time, trip_end_time, trip_duration_min, start_station_id,
                  lower(trim(bike_type)) AS bike_type,
                  CASE WHEN lower(trim(user_type)) = 'annual member' THEN 'Annual Member'
                       WHEN lower(trim(user_type)) = 'casual' THEN 'Casual'
                       ELSE user_type END AS user_type,
                  received_at
           FROM latest)
SELECT * FROM n
WHERE trip_start_time IS NOT NULL AND trip_duration_min IS NOT NULL AND trip_duration_min >= 0
  AND bike_type IN (SELECT bike_type FROM bike_types)
  AND start_station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
