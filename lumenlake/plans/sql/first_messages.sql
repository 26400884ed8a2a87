-- The first four messages of the topic by offset, then partition, as raw text.
SELECT "partition", "offset", decode("key") AS "key", decode("value") AS "value"
FROM meter_topic
ORDER BY "offset", "partition"
LIMIT 4
