-- Log return of each bar's close over the symbol's previous bar.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
p AS (SELECT symbol, ts, lag(ts) OVER w AS prev_ts, lag("close") OVER w AS prev_close, "close"
      FROM deduped WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, prev_ts,
       CASE WHEN prev_close > 0 AND NOT isnan(prev_close) AND "close" > 0 AND NOT isnan("close")
            THEN ln("close" / prev_close) END AS log_return
FROM p WHERE prev_ts IS NOT NULL
