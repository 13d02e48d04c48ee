-- Traded volume rolled up by asset class, venue and symbol.
SELECT CAST(grouping(s.asset_class) + grouping(s.venue) + grouping(t.symbol) AS INTEGER) AS level,
       s.asset_class, s.venue, t.symbol, count(*) AS ticks, sum(abs(t.volume)) AS total_volume
FROM ticks t JOIN symbols s ON s.symbol = t.symbol
GROUP BY ROLLUP (s.asset_class, s.venue, t.symbol)
