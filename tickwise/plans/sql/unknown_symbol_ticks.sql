-- Symbols that tick but are not listed, NULL included.
SELECT symbol, count(*) AS ticks, timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM ticks t WHERE NOT EXISTS (SELECT 1 FROM symbols s WHERE s.symbol = t.symbol)
GROUP BY symbol
