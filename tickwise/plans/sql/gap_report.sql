-- Consecutive bar times of a symbol more than a minute apart.
WITH d AS (SELECT DISTINCT symbol, timezone('UTC', ts) AS ts FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS gap_after, ts AS gap_before FROM d)
SELECT symbol, gap_after, gap_before,
       CAST(floor((epoch_us(gap_before) - epoch_us(gap_after)) / 60000000) - 1 AS BIGINT) AS missing_minutes
FROM p WHERE epoch_us(gap_before) - epoch_us(gap_after) > 60000000
