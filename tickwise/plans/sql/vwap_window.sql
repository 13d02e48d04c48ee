-- Volume-weighted typical price per symbol in disjoint 10-minute windows.
WITH t AS (
  SELECT symbol, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', ts)) AS window_start,
         abs(volume) AS w, (high + low + "close") / 3 AS typical
  FROM ticks
  WHERE ts IS NOT NULL AND high IS NOT NULL AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low)
    AND "close" IS NOT NULL AND NOT isnan("close") AND volume IS NOT NULL AND NOT isnan(volume))
SELECT window_start, symbol,
       CASE WHEN sum(w) <> 0 THEN sum(typical * w) / sum(w) END AS vwap, sum(w) AS total_volume
FROM t GROUP BY window_start, symbol
