-- The first arrival of every distinct (key, value) pair.
SELECT key, value, topic, "partition", "offset", "timestamp", timestamp_type
FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS n
  FROM ride_messages)
WHERE n = 1
