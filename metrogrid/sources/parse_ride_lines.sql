-- Accepted ride-file lines as typed ride events, with file and line number.
WITH split_lines AS (
  SELECT file_name, line_no, line, body,
         list_transform(string_split(body, ','), lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS f
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
        FROM ride_lines)
), classified AS (
  SELECT *,
    CASE WHEN regexp_full_match(body, '[ \t]*') THEN 'empty'
         WHEN regexp_replace(string_split(body, ',')[1], '^[ \t]+|[ \t]+$', '', 'g') = 'ride_id' THEN 'header'
         WHEN len(f) <> 9 THEN 'field_count'
         WHEN regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
          AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NOT NULL
          AND upper(f[3]) IN ('START', 'END')
          AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?'))
          AND (f[5] = '' OR regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?'))
          AND (f[6] = '' OR regexp_full_match(f[6], '[+-]?[0-9]+(\.[0-9]+)?'))
          AND (f[7] = '' OR regexp_full_match(f[7], '[+-]?[0-9]+(\.[0-9]+)?'))
          AND (f[8] = '' OR (regexp_full_match(f[8], '[0-9]+') AND TRY_CAST(f[8] AS INTEGER) BETWEEN 0 AND 32767))
          AND (f[9] = '' OR regexp_full_match(f[9], '[+-]?[0-9]+(\.[0-9]+)?'))
         THEN NULL ELSE 'bad_value' END AS reason
  FROM split_lines
)
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS ride_id,
       CAST(strptime(f[2], '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS ts,
       upper(f[3]) = 'START' AS is_start,
       CAST(nullif(f[4], '') AS DOUBLE) AS start_lon, CAST(nullif(f[5], '') AS DOUBLE) AS start_lat,
       CAST(nullif(f[6], '') AS DOUBLE) AS end_lon, CAST(nullif(f[7], '') AS DOUBLE) AS end_lat,
       CAST(nullif(f[8], '') AS SMALLINT) AS passenger_cnt,
       CAST(nullif(f[9], '') AS DOUBLE) AS travel_distance
FROM classified
WHERE reason IS NULL
