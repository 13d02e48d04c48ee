-- Mean close minus mean open per symbol and trading session (gaps over five minutes split sessions).
WITH t AS (SELECT symbol, timezone('UTC', ts) AS ts, "open", "close" FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT DISTINCT symbol, ts FROM t),
p AS (SELECT symbol, ts, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM d),
s AS (SELECT symbol, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY symbol ORDER BY ts) AS session FROM p)
SELECT t.symbol, min(t.ts) AS session_start, max(t.ts) AS session_end, count(*) AS ticks,
       avg(t."close") - avg(t."open") AS profit
FROM t JOIN s USING (symbol, ts) GROUP BY t.symbol, s.session
