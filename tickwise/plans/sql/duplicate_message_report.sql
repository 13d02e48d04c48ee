-- Redelivered records and distinct payloads per topic.
WITH records AS (
  SELECT topic, "partition", "offset", count(*) AS copies, any_value("value") AS v,
         bool_or("value" IS NULL) AS is_null
  FROM tick_messages GROUP BY ALL)
SELECT topic, CAST(sum(copies) AS BIGINT) AS "rows", count(*) AS records,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       count(DISTINCT v) AS payloads, CAST(count(*) FILTER (WHERE is_null) AS BIGINT) AS null_values
FROM records GROUP BY topic
