-- Every tick with the reference data of its symbol.
SELECT t.symbol, timezone('UTC', t.ts) AS ts, t."close", t.volume, s.asset_class, s.venue, s.quote_currency
FROM ticks t LEFT JOIN symbols s ON s.symbol = t.symbol
