-- The topic without redelivered copies: same key and value bytes within one hour after an earlier copy.
WITH w AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS prev
  FROM change_topic)
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM w
WHERE prev IS NULL OR "timestamp" - prev > INTERVAL 1 HOUR
