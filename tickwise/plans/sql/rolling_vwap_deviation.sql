-- Distance of each close from the VWAP of the last 10 minutes, in units of that window's price spread.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
priced AS (
  SELECT symbol, ts, "close", high, low, abs(volume) AS w, (high + low + "close") / 3 AS typical FROM deduped
  WHERE isfinite(high) AND isfinite(low) AND isfinite("close") AND isfinite(volume)),
framed AS (
  SELECT symbol, ts, "close", sum(typical * w) OVER last AS traded, sum(w) OVER last AS total,
         max(greatest(high, low)) OVER last - min(least(high, low)) OVER last AS spread
  FROM priced
  WINDOW last AS (PARTITION BY symbol ORDER BY ts RANGE BETWEEN INTERVAL 599999999 MICROSECONDS PRECEDING AND CURRENT ROW))
SELECT symbol, ts, "close", CASE WHEN total <> 0 THEN traded / total END AS vwap, spread,
       CASE WHEN total <> 0 AND spread <> 0 THEN ("close" - traded / total) / spread END AS deviation
FROM framed
