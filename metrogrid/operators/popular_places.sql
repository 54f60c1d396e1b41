-- Windows, kinds and cells with more than 3 events, with the cell centre.
WITH used AS (
  SELECT ts, is_start,
         CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
         CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat
  FROM ride_events
  WHERE ts IS NOT NULL AND start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95 AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95
), placed AS (
  SELECT is_start, epoch_us(ts) // 300000000 AS slot,
         CAST(least((CAST(floor(lat * 1e6 + 0.5) AS BIGINT) - 40450000) // 2000, 249) * 300
              + least((CAST(floor(lon * 1e6 + 0.5) AS BIGINT) + 74300000) // 2000, 299) AS INTEGER) AS cell_id
  FROM used
), counted AS (
  SELECT slot - k AS first_slot, is_start, cell_id, count(*) AS cnt
  FROM placed CROSS JOIN (VALUES (0), (1), (2)) AS back(k)
  GROUP BY 1, 2, 3
)
SELECT to_timestamp(first_slot * 300) AS window_start,
       to_timestamp((first_slot + 3) * 300) AS window_end,
       is_start, cell_id,
       ((cell_id % 300) * 2000 + 1000 - 74300000) / 1e6 AS lon,
       ((cell_id // 300) * 2000 + 1000 + 40450000) / 1e6 AS lat,
       cnt
FROM counted
WHERE cnt > 3
