-- The three busiest departure stations of each ward and their share of the ward's trips.
WITH st AS (SELECT DISTINCT station_id, ward FROM stations),
     c AS (SELECT st.ward, st.station_id,
                  (SELECT COUNT(*) FROM trips t WHERE t.start_station_id = st.station_id) AS trips
           FROM st),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY ward ORDER BY trips DESC, station_id) AS rank,
                  SUM(trips) OVER (PARTITION BY ward) AS ward_trips FROM c)
SELECT ward, CAST(rank AS INTEGER) AS rank, station_id, trips,
       100.0 * trips / NULLIF(ward_trips, 0) AS share_of_ward_pct
FROM r WHERE rank <= 3
