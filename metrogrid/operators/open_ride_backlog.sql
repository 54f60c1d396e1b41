-- Rides and cells open when each hour ends, by looking at all events before that moment.
WITH in_box AS (SELECT * FROM ride_events WHERE start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95 AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95),
routed AS (
  SELECT *, unnest(generate_series(least(lo, 249), least(hi, 249))) AS grid_row
  FROM (
    SELECT *,
      CASE WHEN dx = 0 THEN least(least(ay, by_) // 2000, 249)
           WHEN dy > 0 THEN nl // den WHEN dy < 0 THEN nr // den ELSE ay // 2000 END AS lo,
      CASE WHEN dx = 0 THEN least(greatest(ay, by_) // 2000, 249)
           WHEN dy > 0 THEN (CASE WHEN is_last THEN nr // den ELSE (nr - 1) // den END)
           WHEN dy < 0 THEN nl // den ELSE ay // 2000 END AS hi
    FROM (
      SELECT *, ay * dx + (xl - ax) * dy AS nl, ay * dx + (xr - ax) * dy AS nr, dx * 2000 AS den
      FROM (
        SELECT *, grid_col = least(bx // 2000, 299) AS is_last, greatest(ax, grid_col * 2000) AS xl,
               CASE WHEN grid_col = least(bx // 2000, 299) THEN bx ELSE (grid_col + 1) * 2000 END AS xr,
               bx - ax AS dx, by_ - ay AS dy
        FROM (
          SELECT *, unnest(generate_series(least(ax // 2000, 299), least(bx // 2000, 299))) AS grid_col
          FROM (
            SELECT *,
              CASE WHEN x0 > x1 THEN x1 ELSE x0 END AS ax, CASE WHEN x0 > x1 THEN y1 ELSE y0 END AS ay,
              CASE WHEN x0 > x1 THEN x0 ELSE x1 END AS bx, CASE WHEN x0 > x1 THEN y0 ELSE y1 END AS by_
            FROM (
              SELECT *,
                CAST(floor(start_lon * 1e6 + 0.5) AS BIGINT) + 74300000 AS x0,
                CAST(floor(start_lat * 1e6 + 0.5) AS BIGINT) - 40450000 AS y0,
                CAST(floor(end_lon * 1e6 + 0.5) AS BIGINT) + 74300000 AS x1,
                CAST(floor(end_lat * 1e6 + 0.5) AS BIGINT) - 40450000 AS y1
              FROM in_box))))))),
moments AS (SELECT DISTINCT date_trunc('hour', ts) AS hour FROM ride_events WHERE ts IS NOT NULL),
-- A START comes before an END of the same time.
ride_state AS (
  SELECT hour, ride_id, max(epoch_us(ts) * 4 + 2) FILTER (NOT is_start) AS last_end,
         max(epoch_us(ts) * 4 + 1) FILTER (is_start AND start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95
                                           AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95) AS last_start
  FROM moments JOIN ride_events ON ts < hour + INTERVAL 1 HOUR
  GROUP BY ALL),
cell_state AS (
  SELECT hour, ride_id, grid_row * 300 + grid_col AS cell_id, max(epoch_us(ts) * 4 + 2) FILTER (NOT is_start) AS cell_end,
         max(epoch_us(ts) * 4 + 1) FILTER (is_start) AS cell_start
  FROM moments JOIN routed ON ts < hour + INTERVAL 1 HOUR
  GROUP BY ALL),
held AS (
  SELECT hour, count(*) AS held_cells, count(*) FILTER (last_end > cell_start) AS stale_cells
  FROM cell_state JOIN ride_state USING (hour, ride_id)
  WHERE cell_start > coalesce(cell_end, 0)
  GROUP BY hour),
opened AS (SELECT hour, count(*) AS open_rides FROM ride_state WHERE last_start > coalesce(last_end, 0) GROUP BY hour)
SELECT hour, coalesce(open_rides, 0) AS open_rides, coalesce(held_cells, 0) AS held_cells, coalesce(stale_cells, 0) AS stale_cells
FROM moments LEFT JOIN opened USING (hour) LEFT JOIN held USING (hour)
