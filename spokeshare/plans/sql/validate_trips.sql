-- Each raw trip record with its first failing validation rule, or none.
SELECT trip_id, received_at, reason IS NULL AS is_valid, reason AS reject_reason
FROM (SELECT t.trip_id, t.received_at,
             CASE WHEN t.trip_start_time IS NULL THEN 'missing_start_time'
                  WHEN t.trip_duration_min IS NULL THEN 'missing_duration'
                  WHEN t.trip_duration_min < 0 THEN 'negative_duration'
                  WHEN lower(trim(t.bike_type)) IS NULL
                       OR lower(trim(t.bike_type)) NOT IN (SELECT bike_type FROM bike_types) THEN 'unknown_bike_type'
                  WHEN t.start_station_id IS NULL THEN 'missing_station'
                  WHEN t.start_station_id NOT IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) THEN 'unknown_station'
             END AS reason
      FROM trips t)
