-- Ticks whose symbol was on some watchlist at the tick's time.
SELECT t.symbol, timezone('UTC', t.ts) AS ts, t."open", t.high, t.low, t."close", t.volume,
       timezone('UTC', t.arrival_ts) AS arrival_ts
FROM ticks t
WHERE t.symbol IS NOT NULL AND t.ts IS NOT NULL AND EXISTS (
  SELECT 1 FROM watchlists w
  WHERE w.symbol = t.symbol AND w.added_at <= t.ts AND (w.removed_at IS NULL OR t.ts < w.removed_at))
