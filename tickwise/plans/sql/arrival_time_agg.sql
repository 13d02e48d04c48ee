-- Total absolute volume per symbol in disjoint 10-minute windows of arrival time.
WITH t AS (SELECT symbol, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', arrival_ts)) AS window_start, volume
           FROM ticks WHERE arrival_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, sum(abs(volume)) AS total_volume
FROM t GROUP BY window_start, symbol
