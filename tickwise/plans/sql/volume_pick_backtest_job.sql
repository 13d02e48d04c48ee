-- Each window's most traded symbol, bought in the next window and sold in the one after, beside the market's mean trade.
WITH t AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', ts)) AS window_start FROM ticks WHERE ts IS NOT NULL),
scores AS (SELECT window_start, symbol, sum(abs(volume)) AS score FROM t GROUP BY ALL),
picks AS (
  SELECT window_start + INTERVAL 10 MINUTE AS window_end, symbol FROM (
    SELECT * FROM scores WHERE score IS NOT NULL AND NOT isnan(score)
    QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY score DESC, symbol ASC NULLS FIRST) = 1)
  WHERE symbol IS NOT NULL),
prices AS (
  SELECT window_start, symbol, CASE WHEN sum(abs(volume)) <> 0
         THEN sum((high + low + "close") / 3 * abs(volume)) / sum(abs(volume)) END AS vwap
  FROM t WHERE symbol IS NOT NULL AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan("close") AND NOT isnan(volume)
  GROUP BY ALL),
trades AS (
  SELECT b.window_start, b.symbol, s.vwap / b.vwap - 1 AS r
  FROM prices b JOIN prices s ON s.symbol = b.symbol AND s.window_start = b.window_start + INTERVAL 10 MINUTE
  WHERE b.vwap > 0 AND s.vwap > 0 AND isfinite(b.vwap) AND isfinite(s.vwap)),
market AS (SELECT window_start, avg(r) AS r FROM trades GROUP BY ALL)
SELECT p.window_end, p.symbol, b.vwap AS entry_price, s.vwap AS exit_price, t.r AS trade_return, m.r AS market_return,
       coalesce(exp(sum(ln(1 + t.r)) OVER so_far), 1) AS equity,
       coalesce(exp(sum(ln(1 + m.r)) OVER so_far), 1) AS market_equity
FROM picks p
LEFT JOIN prices b ON b.symbol = p.symbol AND b.window_start = p.window_end
LEFT JOIN prices s ON s.symbol = p.symbol AND s.window_start = p.window_end + INTERVAL 10 MINUTE
LEFT JOIN trades t ON t.symbol = p.symbol AND t.window_start = p.window_end
LEFT JOIN market m ON m.window_start = p.window_end
WINDOW so_far AS (ORDER BY p.window_end)
