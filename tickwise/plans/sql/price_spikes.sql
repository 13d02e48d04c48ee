-- Valid bars whose close moved more than 5% from the previous valid close.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (SELECT symbol, ts, "close" FROM deduped WHERE "close" > 0 AND NOT isnan("close")),
p AS (SELECT symbol, ts, lag(ts) OVER w AS prev_ts, lag("close") OVER w AS prev_close, "close"
      FROM valid WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, prev_ts, prev_close, "close", "close" / prev_close - 1 AS change
FROM p WHERE prev_ts IS NOT NULL AND abs("close" / prev_close - 1) > 0.05
