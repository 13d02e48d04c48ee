-- Sliding-window profits that ticks arriving after 2026-02-17 change.
WITH t AS (SELECT symbol, timezone('UTC', ts) AS ts, "open", "close",
                  coalesce(timezone('UTC', arrival_ts) < TIMESTAMP '2026-02-17 00:00:00', false) AS early
           FROM ticks WHERE ts IS NOT NULL),
sliding AS (SELECT t.*, time_bucket(INTERVAL 5 MINUTE, ts) - h.i * INTERVAL 5 MINUTE AS window_start
            FROM t CROSS JOIN (VALUES (0), (1)) AS h(i)),
after AS (SELECT window_start, symbol, avg("close") - avg("open") AS new_profit FROM sliding GROUP BY ALL),
before AS (SELECT window_start, symbol, avg("close") - avg("open") AS old_profit FROM sliding WHERE early GROUP BY ALL)
SELECT a.window_start, a.window_start + INTERVAL 10 MINUTE AS window_end, a.symbol, b.old_profit, a.new_profit
FROM after a LEFT JOIN before b ON a.window_start = b.window_start AND a.symbol IS NOT DISTINCT FROM b.symbol
WHERE a.window_start + INTERVAL 10 MINUTE <= TIMESTAMP '2026-02-17 00:00:00'
  AND (b.window_start IS NULL OR (b.old_profit IS DISTINCT FROM a.new_profit
       AND NOT (isnan(b.old_profit) AND isnan(a.new_profit))))
