-- Standard deviation of one-bar log returns per symbol over 10-minute windows every 5 minutes.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
p AS (SELECT symbol, ts, lag("close") OVER (PARTITION BY symbol ORDER BY ts) AS prev, "close" FROM deduped),
r AS (SELECT symbol, ts, ln("close" / prev) AS log_return FROM p
      WHERE prev > 0 AND NOT isnan(prev) AND "close" > 0 AND NOT isnan("close")),
sliding AS (SELECT r.*, time_bucket(INTERVAL 5 MINUTE, ts) - h.i * INTERVAL 5 MINUTE AS window_start
            FROM r CROSS JOIN (VALUES (0), (1)) AS h(i))
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, symbol, count(*) AS n_returns,
       stddev_samp(log_return) AS volatility
FROM sliding GROUP BY window_start, symbol
