-- Sliding windows led by each symbol by profit and their share of all led windows.
WITH t AS (SELECT symbol, timezone('UTC', ts) AS ts, "open", "close" FROM ticks WHERE ts IS NOT NULL),
sliding AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTE, ts) - h.i * INTERVAL 5 MINUTE AS window_start
  FROM t CROSS JOIN (VALUES (0), (1)) AS h(i)),
scores AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
         avg("close") - avg("open") AS score
  FROM sliding GROUP BY window_start, symbol),
leaders AS (
  SELECT window_start, window_end, symbol, score FROM scores
  WHERE score IS NOT NULL AND NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY score DESC, symbol ASC NULLS FIRST) = 1)
SELECT symbol, count(*) AS windows, count(*) / (SELECT count(*) FROM leaders) AS share, max(score) AS best_score FROM leaders GROUP BY symbol
