-- First and last start, elapsed 24-hour periods plus one, calendar days and active dates.
SELECT MIN(trip_start_time) AS first_start,
       MAX(trip_start_time) AS last_start,
       CAST(date_sub('day', MIN(trip_start_time), MAX(trip_start_time)) + 1 AS BIGINT) AS elapsed_days,
       CAST(date_diff('day', CAST(MIN(trip_start_time) AS DATE), CAST(MAX(trip_start_time) AS DATE)) + 1 AS BIGINT) AS calendar_days,
       CASE WHEN MIN(trip_start_time) IS NULL THEN NULL
            ELSE COUNT(DISTINCT CAST(trip_start_time AS DATE)) END AS active_dates
FROM trips
