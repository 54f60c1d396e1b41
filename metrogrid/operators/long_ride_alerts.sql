-- STARTs whose ride has no further event for over two hours, as far as the table goes.
WITH seq AS (
  SELECT *, lead(ts) OVER w AS next_ts, max(ts) OVER () AS last_ts
  FROM ride_events
  WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY ride_id ORDER BY ts, CASE WHEN is_start THEN 0 ELSE 1 END, start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST, passenger_cnt NULLS FIRST, travel_distance NULLS FIRST)
)
SELECT ride_id, ts AS start_ts, start_lon, start_lat, end_lon, end_lat, passenger_cnt
FROM seq
WHERE is_start AND coalesce(next_ts, last_ts) - ts > INTERVAL 2 HOURS
