-- The never-reset profit record holder kept separately inside each asset class.
WITH t AS (SELECT symbol, timezone('UTC', ts) AS ts, "open", "close" FROM ticks WHERE ts IS NOT NULL),
sliding AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTE, ts) - h.i * INTERVAL 5 MINUTE AS window_start
  FROM t CROSS JOIN (VALUES (0), (1)) AS h(i)),
scores AS (
  SELECT s.asset_class, w.window_start, w.window_start + INTERVAL 10 MINUTE AS window_end, w.symbol,
         avg(w."close") - avg(w."open") AS score
  FROM sliding w JOIN symbols s ON s.symbol = w.symbol
  GROUP BY s.asset_class, w.window_start, w.symbol),
leaders AS (
  SELECT * FROM scores WHERE score IS NOT NULL AND NOT isnan(score)
  QUALIFY row_number() OVER (PARTITION BY asset_class, window_start ORDER BY score DESC, symbol ASC NULLS FIRST) = 1),
with_previous AS (
  SELECT *, greatest(0, coalesce(max(score) OVER (
           PARTITION BY asset_class ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS previous
  FROM leaders)
SELECT asset_class, window_start, window_end,
       last_value(CASE WHEN score > previous THEN symbol END IGNORE NULLS)
         OVER (PARTITION BY asset_class ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS symbol,
       greatest(score, previous) AS score
FROM with_previous
