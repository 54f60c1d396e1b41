-- Trips from the topic: an END whose previous message of the ride (arrival order) is a START.
WITH decoded_text AS (
  SELECT "partition", "offset", "timestamp", key, value,
         regexp_replace(decode(value), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM ride_messages
), objects AS (
  SELECT * FROM decoded_text
  WHERE value IS NOT NULL AND CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
), decoded AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS key,
    CASE WHEN json_type(t, '$.ride_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.ride_id') AS BIGINT) END AS ride_id,
    CASE WHEN json_type(t, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.ts'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
         THEN CAST(TRY_CAST(replace(replace(json_extract_string(t, '$.ts'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS TIMESTAMPTZ) END AS ts,
    CASE WHEN json_type(t, '$.is_start') = 'BOOLEAN' THEN CAST(json_extract_string(t, '$.is_start') AS BOOLEAN) END AS is_start,
    CASE WHEN json_type(t, '$.start_lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.start_lon') AS DOUBLE) END AS start_lon,
    CASE WHEN json_type(t, '$.start_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.start_lat') AS DOUBLE) END AS start_lat,
    CASE WHEN json_type(t, '$.end_lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.end_lon') AS DOUBLE) END AS end_lon,
    CASE WHEN json_type(t, '$.end_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.end_lat') AS DOUBLE) END AS end_lat,
    CASE WHEN json_type(t, '$.passenger_cnt') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(t, '$.passenger_cnt') AS SMALLINT) END AS passenger_cnt,
    CASE WHEN json_type(t, '$.travel_distance') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(t, '$.travel_distance') AS DOUBLE) END AS travel_distance
  FROM objects
),
seq AS (
  SELECT ride_id, ts, is_start, travel_distance,
         lag(is_start) OVER w AS prev_is_start, lag(ts) OVER w AS prev_ts
  FROM decoded
  WHERE ride_id IS NOT NULL AND ts IS NOT NULL AND is_start IS NOT NULL
  WINDOW w AS (PARTITION BY ride_id ORDER BY "timestamp", "partition", "offset")
)
SELECT ride_id, prev_ts AS start_ts, ts AS end_ts, travel_distance,
       CASE WHEN (epoch_us(ts) // 1000) <> (epoch_us(prev_ts) // 1000)
            THEN travel_distance / CAST((epoch_us(ts) // 1000) - (epoch_us(prev_ts) // 1000) AS DOUBLE) * 3600000.0
       END AS avg_speed
FROM seq
WHERE NOT is_start AND prev_is_start
