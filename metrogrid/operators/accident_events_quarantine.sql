-- Accident reports that cannot be placed in time or on the grid, with the reason.
SELECT *,
  CASE WHEN ts IS NULL THEN 'no_time'
       WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) THEN 'no_position'
       ELSE 'outside_area' END AS reason
FROM accident_events
WHERE ts IS NULL OR NOT coalesce(lon BETWEEN -74.30 AND -73.70 AND lat BETWEEN 40.45 AND 40.95, false)
