-- Records of the subscribed topics bars.fx and bars.crypto, read as a stream.
SELECT "key", "value", topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM tick_messages WHERE topic IN ('bars.fx', 'bars.crypto')
