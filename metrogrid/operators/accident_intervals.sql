-- Accident lifetimes per cell: runs of OPENs closed by the next CLEAR.
WITH acc AS (
  SELECT accident_id, ts, is_cleared,
         CAST(least((CAST(floor(lat * 1e6 + 0.5) AS BIGINT) - 40450000) // 2000, 249) * 300
              + least((CAST(floor(lon * 1e6 + 0.5) AS BIGINT) + 74300000) // 2000, 299) AS INTEGER) AS cell_id,
         epoch_us(ts) * 4 + CASE WHEN is_cleared THEN 3 ELSE 0 END AS ord
  FROM accident_events
  WHERE ts IS NOT NULL AND lon BETWEEN -74.30 AND -73.70 AND lat BETWEEN 40.45 AND 40.95
),
seq AS (
  SELECT *, lag(is_cleared) OVER w AS prev_cleared,
         lead(is_cleared) OVER w AS next_cleared, lead(ts) OVER w AS next_ts
  FROM acc
  WINDOW w AS (PARTITION BY accident_id, cell_id ORDER BY ord)
),
runs AS (
  SELECT *, sum(CASE WHEN NOT is_cleared AND (prev_cleared IS NULL OR prev_cleared) THEN 1 ELSE 0 END)
            OVER (PARTITION BY accident_id, cell_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM seq
)
SELECT accident_id, cell_id, min(ts) AS opened_ts,
       max(CASE WHEN next_cleared THEN next_ts END) AS cleared_ts, count(*) AS opens
FROM runs
WHERE NOT is_cleared
GROUP BY accident_id, cell_id, run
