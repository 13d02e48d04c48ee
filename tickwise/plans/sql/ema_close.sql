-- Exponential moving average of close (n = 10) over each symbol's valid bars, step by step.
WITH RECURSIVE deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (SELECT symbol, ts, "close" FROM deduped WHERE "close" > 0 AND NOT isnan("close")),
numbered AS (SELECT symbol, ts, "close", row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM valid),
ema(symbol, n, ts, "close", ema) AS (
  SELECT symbol, n, ts, "close", "close" FROM numbered WHERE n = 1
  UNION ALL
  SELECT x.symbol, x.n, x.ts, x."close", (2.0::DOUBLE / 11) * x."close" + (1 - 2.0::DOUBLE / 11) * e.ema
  FROM ema e JOIN numbered x ON x.symbol = e.symbol AND x.n = e.n + 1)
SELECT symbol, ts, "close", ema FROM ema
