-- Distance between each group's latest committed offset and the end of each partition.
WITH positions AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset,
         max(committed_at) AS last_commit
  FROM consumer_offsets GROUP BY ALL),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM tick_messages GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, e.end_offset,
       e.end_offset - p.committed_offset AS lag, timezone('UTC', p.last_commit) AS last_commit
FROM positions p LEFT JOIN ends e USING (topic, "partition")
