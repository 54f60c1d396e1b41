-- The landed topic: every message once, all columns unchanged.
SELECT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM ride_messages
