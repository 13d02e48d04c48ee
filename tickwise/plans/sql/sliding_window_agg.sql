-- Ticks per symbol in 10-minute windows starting every 5 minutes.
WITH t AS (SELECT symbol, timezone('UTC', ts) AS ts FROM ticks WHERE ts IS NOT NULL),
sliding AS (
  SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) - h.i * INTERVAL 5 MINUTE AS window_start
  FROM t CROSS JOIN (VALUES (0), (1)) AS h(i))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, count(*) AS n_ticks
FROM sliding GROUP BY ALL
