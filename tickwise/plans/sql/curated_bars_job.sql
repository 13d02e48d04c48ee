-- Repaired bars of listed symbols that break no rule, the latest version of each.
WITH received AS (
  SELECT t.symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", abs(volume) AS volume,
         timezone('UTC', arrival_ts) AS arrival_ts, upper(trim(t.symbol, E' \t\n\r\x0B\x0C')) AS respelt,
         coalesce(high < low AND NOT isnan(high) AND NOT isnan(low), false) AS swapped
  FROM ticks t),
repaired AS (
  SELECT CASE WHEN symbol IN (SELECT symbol FROM symbols) THEN symbol ELSE respelt END AS symbol, ts, "open",
         CASE WHEN swapped THEN low ELSE high END AS high, CASE WHEN swapped THEN high ELSE low END AS low,
         "close", volume, arrival_ts
  FROM received),
accepted AS (
  SELECT * FROM repaired
  WHERE symbol IN (SELECT symbol FROM symbols) AND symbol = upper(trim(symbol, E' \t\n\r\x0B\x0C'))
    AND ts >= TIMESTAMP '2026-02-02 00:00:00' AND ts < TIMESTAMP '2026-03-04 00:00:00' AND arrival_ts >= ts
    AND NOT isnan("open") AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan("close") AND NOT isnan(volume)
    AND low > 0 AND "open" BETWEEN low AND high AND "close" BETWEEN low AND high)
SELECT * FROM accepted
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC, "close" DESC, "open" DESC, high DESC,
                           low DESC, volume DESC) = 1
