-- Ticks a one-minute event-time watermark would reject, taking ticks in arrival order.
WITH t AS (SELECT symbol, epoch_us(ts) AS ts_us, epoch_us(arrival_ts) AS arr_us FROM ticks
           WHERE ts IS NOT NULL AND arrival_ts IS NOT NULL),
w AS (SELECT *, max(ts_us) OVER (ORDER BY arr_us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS wm FROM t)
SELECT symbol, count(*) AS ticks, count(*) FILTER (WHERE ts_us < wm) AS late_ticks,
       max((wm - ts_us) / 1e6) FILTER (WHERE ts_us < wm) AS max_late_seconds
FROM w GROUP BY symbol
