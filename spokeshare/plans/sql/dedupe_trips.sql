-- Latest version of every trip id.
SELECT DISTINCT trip_id, trip_start_time, trip_end_time, trip_duration_min, start_station_id,
       bike_type, user_type, received_at
FROM trips
QUALIFY received_at = MAX(received_at) OVER (PARTITION BY trip_id)
