-- Best symbol by traded volume in each tumbling window.
WITH t AS (SELECT symbol, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', ts)) AS window_start, volume
           FROM ticks WHERE ts IS NOT NULL),
scores AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, sum(abs(volume)) AS score
  FROM t GROUP BY window_start, symbol),
leaders AS (
  SELECT window_start, window_end, symbol, score FROM scores
  WHERE score IS NOT NULL AND NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY score DESC, symbol ASC NULLS FIRST) = 1)
SELECT * FROM leaders
