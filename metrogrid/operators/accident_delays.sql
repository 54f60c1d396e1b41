-- Alerts per cell: a START while an accident is open, and an OPEN per open ride.
WITH acc AS (
  SELECT accident_id, ts, is_cleared,
         CAST(least((CAST(floor(lat * 1e6 + 0.5) AS BIGINT) - 40450000) // 2000, 249) * 300
              + least((CAST(floor(lon * 1e6 + 0.5) AS BIGINT) + 74300000) // 2000, 299) AS INTEGER) AS cell_id,
         epoch_us(ts) * 4 + CASE WHEN is_cleared THEN 3 ELSE 0 END AS ord
  FROM accident_events
  WHERE ts IS NOT NULL AND lon BETWEEN -74.30 AND -73.70 AND lat BETWEEN 40.45 AND 40.95
),
in_box AS (SELECT * FROM ride_events WHERE ts IS NOT NULL AND start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95 AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95),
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
rides AS (
  SELECT CAST(grid_row * 300 + grid_col AS INTEGER) AS cell_id, ride_id, ts, is_start,
         start_lon, start_lat, end_lon, end_lat,
         epoch_us(ts) * 4 + CASE WHEN is_start THEN 1 ELSE 2 END AS ord
  FROM routed
),
ride_seq AS (
  SELECT *, lead(ord) OVER (PARTITION BY cell_id, ride_id ORDER BY ord, start_lon, start_lat, end_lon, end_lat) AS hi
  FROM rides
),
acc_seq AS (SELECT *, lead(ord) OVER (PARTITION BY cell_id, accident_id ORDER BY ord) AS hi FROM acc)
SELECT s.cell_id, 'ride_start' AS cause, s.ts AS alert_ts, s.ride_id, s.ts AS start_ts,
         s.start_lon, s.start_lat, s.end_lon, s.end_lat
  FROM rides s
  WHERE s.is_start AND EXISTS (
    SELECT 1 FROM acc_seq a
    WHERE NOT a.is_cleared AND a.cell_id = s.cell_id AND a.ord < s.ord AND (a.hi IS NULL OR s.ord < a.hi))
UNION ALL
SELECT a.cell_id, 'accident_open' AS cause, a.ts AS alert_ts, r.ride_id, r.ts AS start_ts,
         r.start_lon, r.start_lat, r.end_lon, r.end_lat
  FROM acc_seq a JOIN ride_seq r ON a.cell_id = r.cell_id
  WHERE NOT a.is_cleared AND r.is_start AND r.ord < a.ord AND (r.hi IS NULL OR a.ord < r.hi)
