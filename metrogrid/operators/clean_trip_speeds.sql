-- Speed of every trip paired from in-box events only.
WITH seq AS (
  SELECT ride_id, ts, is_start, travel_distance,
         lag(is_start) OVER w AS prev_is_start, lag(ts) OVER w AS prev_ts
  FROM ride_events
  WHERE ts IS NOT NULL AND start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95 AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95
  WINDOW w AS (PARTITION BY ride_id ORDER BY ts, CASE WHEN is_start THEN 0 ELSE 1 END, start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST, passenger_cnt NULLS FIRST, travel_distance NULLS FIRST)
), trips AS (
  SELECT ride_id, prev_ts AS start_ts, ts AS end_ts, travel_distance
  FROM seq WHERE NOT is_start AND prev_is_start
)
SELECT ride_id, start_ts, end_ts, travel_distance,
       CASE WHEN (epoch_us(end_ts) // 1000) <> (epoch_us(start_ts) // 1000)
            THEN travel_distance / CAST((epoch_us(end_ts) // 1000) - (epoch_us(start_ts) // 1000) AS DOUBLE) * 3600000.0
       END AS avg_speed
FROM trips
