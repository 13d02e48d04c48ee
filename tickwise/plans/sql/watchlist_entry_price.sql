-- Entry close of every watchlist entry: the last bar at or before it was added.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
entries AS (SELECT DISTINCT watchlist_id, symbol, timezone('UTC', added_at) AS added_at FROM watchlists)
SELECT e.watchlist_id, e.symbol, e.added_at, d.ts AS entry_ts, d."close" AS entry_close
FROM entries e LEFT JOIN deduped d ON d.symbol = e.symbol AND d.ts <= e.added_at
QUALIFY row_number() OVER (PARTITION BY e.watchlist_id, e.symbol, e.added_at ORDER BY d.ts DESC NULLS LAST) = 1
