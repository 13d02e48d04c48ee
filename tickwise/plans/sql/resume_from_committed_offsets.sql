-- Records at or after the profit-reader group's latest committed offset.
WITH positions AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS pos
  FROM consumer_offsets WHERE group_id = 'profit-reader' GROUP BY ALL)
SELECT m."key", m."value", m.topic, m."partition", m."offset", timezone('UTC', m."timestamp") AS "timestamp", m."timestampType"
FROM tick_messages m JOIN positions p USING (topic, "partition")
WHERE m."offset" >= p.pos
