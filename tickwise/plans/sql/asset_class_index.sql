-- Price index per asset class: 100 times the exponential of the summed mean log returns of its symbols.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
closes AS (
  SELECT d.symbol, asset_class, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, arg_max("close", ts) AS "close"
  FROM deduped d JOIN symbols s ON d.symbol = s.symbol
  WHERE "close" > 0 AND NOT isnan("close") GROUP BY ALL),
steps AS (
  SELECT c.asset_class, c.window_start, count(*) AS members, avg(ln(c."close" / b."close")) AS step
  FROM closes c JOIN closes b ON b.symbol = c.symbol AND b.window_start = c.window_start - INTERVAL 10 MINUTE GROUP BY ALL)
SELECT asset_class, window_start, members,
       100 * exp(sum(step) OVER (PARTITION BY asset_class ORDER BY window_start)) AS index_level
FROM steps
