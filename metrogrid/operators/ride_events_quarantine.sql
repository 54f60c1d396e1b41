-- Ride events the time and area based jobs cannot use, with the first failing check.
SELECT *,
  CASE WHEN ts IS NULL THEN 'no_time'
       WHEN start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL
         OR isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon) OR isnan(end_lat)
         OR NOT (start_lon BETWEEN -180 AND 180) OR NOT (end_lon BETWEEN -180 AND 180)
         OR NOT (start_lat BETWEEN -90 AND 90) OR NOT (end_lat BETWEEN -90 AND 90) THEN 'bad_coordinate'
       ELSE 'outside_area' END AS reason
FROM ride_events
WHERE ts IS NULL
   OR NOT coalesce(start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95
               AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95, false)
