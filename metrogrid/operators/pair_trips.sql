-- Trips: an END whose previous event of the same ride (event-time order) is a START.
WITH seq AS (
  SELECT ride_id, ts, is_start, travel_distance,
         lag(is_start) OVER w AS prev_is_start, lag(ts) OVER w AS prev_ts
  FROM ride_events
  WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY ride_id ORDER BY ts, CASE WHEN is_start THEN 0 ELSE 1 END, start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST, passenger_cnt NULLS FIRST, travel_distance NULLS FIRST)
)
SELECT ride_id, prev_ts AS start_ts, ts AS end_ts, travel_distance
FROM seq
WHERE NOT is_start AND prev_is_start
