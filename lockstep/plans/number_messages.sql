-- Each message's running number within its partition, in offset order.
SELECT "partition", "offset", row_number() OVER (PARTITION BY "partition" ORDER BY "offset") AS position FROM change_topic
