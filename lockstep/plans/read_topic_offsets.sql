-- The whole topic: every partition from its earliest offset to its latest.
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM change_topic
