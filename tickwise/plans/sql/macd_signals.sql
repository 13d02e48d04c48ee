-- Bars where the MACD line (EMA 12 - EMA 26 of close) crosses its 9-bar signal line.
WITH RECURSIVE deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (SELECT symbol, ts, "close" FROM deduped WHERE "close" > 0 AND NOT isnan("close")),
numbered AS (SELECT symbol, ts, "close", row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM valid),
m(symbol, n, ts, e12, e26, macd, sig) AS (
  SELECT symbol, n, ts, "close", "close", 0.0::DOUBLE, 0.0::DOUBLE FROM numbered WHERE n = 1
  UNION ALL
  SELECT x.symbol, x.n, x.ts,
         (2.0::DOUBLE / 13) * x."close" + (1 - 2.0::DOUBLE / 13) * m.e12,
         (2.0::DOUBLE / 27) * x."close" + (1 - 2.0::DOUBLE / 27) * m.e26,
         ((2.0::DOUBLE / 13) * x."close" + (1 - 2.0::DOUBLE / 13) * m.e12) - ((2.0::DOUBLE / 27) * x."close" + (1 - 2.0::DOUBLE / 27) * m.e26),
         0.2 * (((2.0::DOUBLE / 13) * x."close" + (1 - 2.0::DOUBLE / 13) * m.e12) - ((2.0::DOUBLE / 27) * x."close" + (1 - 2.0::DOUBLE / 27) * m.e26)) + 0.8 * m.sig
  FROM m JOIN numbered x ON x.symbol = m.symbol AND x.n = m.n + 1),
h AS (SELECT symbol, ts, macd, sig, macd - sig AS hist, lag(macd - sig) OVER (PARTITION BY symbol ORDER BY n) AS prev FROM m)
SELECT symbol, ts, macd, sig AS signal, CASE WHEN hist > 0 THEN 'up' ELSE 'down' END AS direction
FROM h WHERE (hist > 0 AND prev <= 0) OR (hist < 0 AND prev >= 0)
