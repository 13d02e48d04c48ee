-- Unlisted spellings of listed symbols, with their tick counts.
WITH counts AS (SELECT symbol, count(*) AS ticks FROM ticks WHERE symbol IS NOT NULL GROUP BY symbol)
SELECT c.symbol AS variant, s.symbol AS listed_symbol, c.ticks
FROM counts c JOIN symbols s ON upper(trim(c.symbol, E' \t\n\r\x0B\x0C')) = s.symbol
WHERE c.symbol NOT IN (SELECT symbol FROM symbols)
