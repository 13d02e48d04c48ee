-- Ticks, active symbols and traded volume per asset class and hour.
SELECT s.asset_class, date_trunc('hour', timezone('UTC', t.ts)) AS hour_start, count(*) AS ticks,
       count(DISTINCT t.symbol) AS symbols, sum(abs(t.volume)) AS total_volume
FROM ticks t JOIN symbols s ON s.symbol = t.symbol
WHERE t.ts IS NOT NULL GROUP BY ALL
