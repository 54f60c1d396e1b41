-- Messages that are tombstones or whose value is not one JSON object.
WITH texts AS (
  SELECT *, regexp_replace(decode(value), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM ride_messages
)
SELECT "partition", "offset", "timestamp", key, value,
       CASE WHEN value IS NULL THEN 'tombstone' ELSE 'malformed' END AS reason
FROM texts
WHERE value IS NULL OR NOT (CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END)
