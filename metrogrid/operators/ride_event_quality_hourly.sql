-- Per UTC hour and kind: all ride events, usable ones, and those set aside by reason.
WITH classified AS (
  SELECT date_trunc('hour', ts) AS hour_start, is_start,
    CASE WHEN ts IS NULL THEN 'no_time'
         WHEN start_lon IS NULL OR start_lat IS NULL OR end_lon IS NULL OR end_lat IS NULL
           OR isnan(start_lon) OR isnan(start_lat) OR isnan(end_lon) OR isnan(end_lat)
           OR NOT (start_lon BETWEEN -180 AND 180) OR NOT (end_lon BETWEEN -180 AND 180)
           OR NOT (start_lat BETWEEN -90 AND 90) OR NOT (end_lat BETWEEN -90 AND 90) THEN 'bad_coordinate'
         WHEN NOT (start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95
               AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95) THEN 'outside_area'
    END AS problem
  FROM ride_events
)
SELECT hour_start, is_start, count(*) AS events,
       count(*) FILTER (WHERE problem IS NULL) AS usable,
       count(*) FILTER (WHERE problem = 'bad_coordinate') AS bad_coordinate,
       count(*) FILTER (WHERE problem = 'outside_area') AS outside_area,
       count(*) FILTER (WHERE problem = 'no_time') AS no_time
FROM classified
GROUP BY hour_start, is_start
