-- Largest fall of close from its running peak per symbol.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (SELECT symbol, ts, "close" FROM deduped WHERE "close" > 0 AND NOT isnan("close")),
d AS (SELECT symbol, ts, "close", max("close") OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING) AS peak FROM valid),
dd AS (SELECT *, 1 - "close" / peak AS drawdown FROM d),
worst AS (SELECT symbol, max(drawdown) AS max_drawdown FROM dd GROUP BY symbol),
trough AS (SELECT dd.symbol, min(dd.ts) AS trough_ts FROM dd JOIN worst USING (symbol)
           WHERE dd.drawdown = worst.max_drawdown GROUP BY dd.symbol),
trough_peak AS (SELECT t.symbol, t.trough_ts, dd.peak FROM trough t JOIN dd ON dd.symbol = t.symbol AND dd.ts = t.trough_ts)
SELECT tp.symbol, min(v.ts) AS peak_ts, tp.trough_ts, w.max_drawdown
FROM trough_peak tp JOIN valid v ON v.symbol = tp.symbol AND v."close" = tp.peak AND v.ts <= tp.trough_ts
JOIN worst w ON w.symbol = tp.symbol
GROUP BY tp.symbol, tp.trough_ts, w.max_drawdown
