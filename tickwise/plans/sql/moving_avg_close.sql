-- Mean close per symbol over 10-minute windows every 5 minutes.
WITH t AS (SELECT symbol, timezone('UTC', ts) AS ts, "close" FROM ticks WHERE ts IS NOT NULL),
sliding AS (
  SELECT t.*, time_bucket(INTERVAL 5 MINUTE, ts) - h.i * INTERVAL 5 MINUTE AS window_start
  FROM t CROSS JOIN (VALUES (0), (1)) AS h(i))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, avg("close") AS avg_close
FROM sliding GROUP BY window_start, symbol
