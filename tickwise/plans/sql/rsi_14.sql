-- Fourteen-bar RSI with Wilder's smoothing, step by step.
WITH RECURSIVE deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (SELECT symbol, ts, "close" FROM deduped WHERE "close" > 0 AND NOT isnan("close")),
numbered AS (SELECT symbol, ts, "close", row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n FROM valid),
ch AS (SELECT symbol, ts, n, greatest("close" - lag("close") OVER w, 0) AS gain,
             greatest(lag("close") OVER w - "close", 0) AS loss
       FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY n)),
seed AS (SELECT symbol, avg(gain) AS g, avg(loss) AS l FROM ch WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14),
r(symbol, n, ts, g, l) AS (
  SELECT c.symbol, c.n, c.ts, s.g, s.l FROM ch c JOIN seed s USING (symbol) WHERE c.n = 15
  UNION ALL
  SELECT c.symbol, c.n, c.ts, (r.g * 13 + c.gain) / 14, (r.l * 13 + c.loss) / 14
  FROM r JOIN ch c ON c.symbol = r.symbol AND c.n = r.n + 1)
SELECT symbol, ts, CASE WHEN l = 0 THEN CASE WHEN g > 0 THEN 100.0 ELSE 50.0 END ELSE 100 - 100 / (1 + g / l) END AS rsi
FROM r
