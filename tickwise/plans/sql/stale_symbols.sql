-- Active listed symbols without a tick in the hour before the end of the span.
WITH active AS (
  SELECT symbol FROM symbols WHERE delisted_at IS NULL OR timezone('UTC', delisted_at) > TIMESTAMP '2026-03-04 00:00:00'),
last AS (
  SELECT symbol, max(timezone('UTC', ts)) AS last_ts FROM ticks
  WHERE timezone('UTC', ts) <= TIMESTAMP '2026-03-04 00:00:00' GROUP BY symbol)
SELECT a.symbol, l.last_ts,
       CAST(floor((epoch_us(TIMESTAMP '2026-03-04 00:00:00') - epoch_us(l.last_ts)) / 60000000) AS BIGINT) AS minutes_quiet
FROM active a LEFT JOIN last l USING (symbol)
WHERE l.last_ts IS NULL OR l.last_ts < TIMESTAMP '2026-03-04 00:00:00' - INTERVAL 60 MINUTE
