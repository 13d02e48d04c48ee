-- Ticks per symbol in disjoint 10-minute windows.
WITH t AS (SELECT symbol, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', ts)) AS window_start
           FROM ticks WHERE ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, count(*) AS n_ticks
FROM t GROUP BY ALL
