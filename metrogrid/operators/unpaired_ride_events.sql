-- Events with a time that are not part of a trip, with why.
WITH seq AS (
  SELECT *, lag(is_start) OVER w AS prev_is_start, lead(is_start) OVER w AS next_is_start,
         lead(ts) OVER w AS next_ts
  FROM ride_events
  WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY ride_id ORDER BY ts, CASE WHEN is_start THEN 0 ELSE 1 END, start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST, passenger_cnt NULLS FIRST, travel_distance NULLS FIRST)
)
SELECT ride_id, ts, is_start, start_lon, start_lat, end_lon, end_lat, passenger_cnt, travel_distance,
       CASE WHEN is_start AND next_ts IS NULL THEN 'open_start'
            WHEN is_start AND next_is_start THEN 'replaced_start'
            ELSE 'orphan_end' END AS status
FROM seq
WHERE (is_start AND (next_ts IS NULL OR next_is_start))
   OR (NOT is_start AND (prev_is_start IS NULL OR NOT prev_is_start))
