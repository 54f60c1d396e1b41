-- Getis-Ord score of the pickups in and around each cell and hour.
WITH boxes AS (
  SELECT epoch_us(date_trunc('hour', ts)) // 3600000000 AS h,
         least((CAST(floor(start_lat * 1e6 + 0.5) AS BIGINT) - 40450000) // 2000, 249) AS r,
         least((CAST(floor(start_lon * 1e6 + 0.5) AS BIGINT) + 74300000) // 2000, 299) AS c, count(*) AS x
  FROM ride_events
  WHERE is_start AND ts IS NOT NULL AND start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95
    AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95
  GROUP BY ALL),
cube AS (
  SELECT min(h) AS h0, max(h) AS h1, 75000.0 * (max(h) - min(h) + 1) AS n, sum(x) / n AS m, sqrt(sum(x * x) / n - m * m) AS d
  FROM boxes),
steps AS (SELECT unnest([-1, 0, 1]) AS step),
near AS (
  SELECT h + a.step AS h, r + b.step AS r, c + e.step AS c, sum(x) AS s,
         coalesce(sum(x) FILTER (a.step = 0 AND b.step = 0 AND e.step = 0), 0) AS x
  FROM boxes, steps a, steps b, steps e
  GROUP BY ALL),
sized AS (
  SELECT *, (3 - (h = h0)::INT - (h = h1)::INT) * (3 - (r IN (0, 249))::INT) * (3 - (c IN (0, 299))::INT) AS w
  FROM near, cube
  WHERE h BETWEEN h0 AND h1 AND r BETWEEN 0 AND 249 AND c BETWEEN 0 AND 299)
SELECT make_timestamp(h * 3600000000) AS hour, CAST(r * 300 + c AS INTEGER) AS cell_id, CAST(x AS BIGINT) AS pickups,
       CAST(s AS BIGINT) AS nearby, CASE WHEN d > 0 THEN (s - m * w) / (d * sqrt((n * w - w * w) / (n - 1))) END AS z_score
FROM sized
