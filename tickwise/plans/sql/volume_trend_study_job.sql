-- How moves with and without exceptional volume went on after 1 to 60 minutes.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (
  SELECT symbol, ts, "open", "close", lag("close") OVER w AS l, lead("close") OVER w AS n
  FROM deduped WHERE "close" > 0 AND isfinite("close") WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
clean AS (
  SELECT symbol, ts, "open", "close" FROM valid
  WHERE l IS NULL OR n IS NULL OR NOT (("close" > 2 * l AND "close" > 2 * n) OR ("close" < l / 2 AND "close" < n / 2))),
v AS (SELECT symbol, ts, abs(volume) AS abs_volume FROM deduped WHERE volume IS NOT NULL AND NOT isnan(volume)),
b AS (SELECT symbol, ts, abs_volume, row_number() OVER w AS n,
             median(abs_volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS baseline
      FROM v WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
spikes AS (SELECT symbol, ts FROM b WHERE n > 60 AND abs_volume > 10 * baseline),
moves AS (
  SELECT c.*, s.ts IS NOT NULL AS spike, CASE WHEN c."close" > c."open" THEN 'up' ELSE 'down' END AS direction
  FROM clean c LEFT JOIN spikes s ON c.symbol = s.symbol AND c.ts = s.ts
  WHERE c."open" > 0 AND isfinite(c."open") AND c."open" <> c."close"),
horizons AS (SELECT *, unnest([1, 5, 15, 30, 60])::INTEGER AS horizon_minutes FROM moves),
ends AS (
  SELECT h.*, c."close" AS later FROM horizons h
  ASOF JOIN clean c ON h.symbol = c.symbol AND h.ts + to_minutes(h.horizon_minutes) >= c.ts WHERE c.ts > h.ts)
SELECT spike, direction, horizon_minutes, count(*) AS moves, avg(ln(later / "close")) AS mean_return,
       avg(CASE WHEN direction = 'up' THEN later > "close" ELSE later < "close" END::INTEGER) AS continued
FROM ends GROUP BY ALL
