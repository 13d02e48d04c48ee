-- The record holder line printed after each window.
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
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY score DESC, symbol ASC NULLS FIRST) = 1),
with_previous AS (
  SELECT *, greatest(0, coalesce(max(score) OVER (
           ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS previous
  FROM leaders),
records AS (
  SELECT window_start, window_end,
         last_value(CASE WHEN score > previous THEN symbol END IGNORE NULLS)
           OVER (ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS symbol,
         greatest(score, previous) AS score, score > previous AS sets
  FROM with_previous)
SELECT window_end, 'Most Profitable stock: ' || coalesce(symbol, 'null') AS line FROM records
