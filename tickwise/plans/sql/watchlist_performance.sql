-- Return of each open watchlist entry up to the end of the span.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
entries AS (
  SELECT DISTINCT watchlist_id, symbol, timezone('UTC', added_at) AS added_at FROM watchlists
  WHERE timezone('UTC', added_at) <= TIMESTAMP '2026-03-04 00:00:00'
    AND (removed_at IS NULL OR timezone('UTC', removed_at) > TIMESTAMP '2026-03-04 00:00:00')),
entry AS (
  SELECT e.*, d."close" AS entry_close
  FROM entries e LEFT JOIN deduped d ON d.symbol = e.symbol AND d.ts <= e.added_at
  QUALIFY row_number() OVER (PARTITION BY e.watchlist_id, e.symbol, e.added_at ORDER BY d.ts DESC NULLS LAST) = 1),
last AS (SELECT symbol, arg_max_null("close", ts) AS last_close FROM deduped WHERE ts <= TIMESTAMP '2026-03-04 00:00:00' GROUP BY symbol)
SELECT e.watchlist_id, e.symbol, e.added_at, e.entry_close, l.last_close,
       CASE WHEN e.entry_close > 0 AND NOT isnan(e.entry_close) AND l.last_close > 0 AND NOT isnan(l.last_close)
            THEN l.last_close / e.entry_close - 1 END AS change
FROM entry e LEFT JOIN last l USING (symbol)
