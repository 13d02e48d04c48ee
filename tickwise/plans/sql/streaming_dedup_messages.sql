-- Each record once: copies share topic, partition and offset and are identical.
SELECT DISTINCT "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM tick_messages
