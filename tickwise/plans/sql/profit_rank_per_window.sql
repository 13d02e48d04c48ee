-- Rank of every symbol by profit inside its sliding window.
WITH t AS (SELECT symbol, timezone('UTC', ts) AS ts, "open", "close" FROM ticks WHERE ts IS NOT NULL),
sliding AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTE, ts) - h.i * INTERVAL 5 MINUTE AS window_start
  FROM t CROSS JOIN (VALUES (0), (1)) AS h(i)),
scores AS (
  SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol,
         avg("close") - avg("open") AS score
  FROM sliding GROUP BY window_start, symbol),
valid AS (SELECT * FROM scores WHERE score IS NOT NULL AND NOT isnan(score))
SELECT window_start, window_end, symbol, score AS profit,
       CAST(rank() OVER (PARTITION BY window_start ORDER BY score DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY window_start) AS n_symbols
FROM valid
