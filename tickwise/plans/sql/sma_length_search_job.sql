-- Gain of holding a symbol while its short moving average is above the long one, for every pair of lengths.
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
means AS (
  SELECT symbol, row_number() OVER w AS i, "close", lead("close") OVER w AS later,
         avg("close") OVER (w ROWS 4 PRECEDING) AS m5,
         avg("close") OVER (w ROWS 9 PRECEDING) AS m10,
         avg("close") OVER (w ROWS 19 PRECEDING) AS m20,
         avg("close") OVER (w ROWS 49 PRECEDING) AS m50,
         avg("close") OVER (w ROWS 99 PRECEDING) AS m100,
         avg("close") OVER (w ROWS 199 PRECEDING) AS m200
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
lengths AS (
  SELECT symbol, i, "close", later, unnest([5, 10, 20, 50, 100, 200]) AS n, unnest([m5, m10, m20, m50, m100, m200]) AS mean FROM means),
tests AS (
  SELECT s.symbol, s.n AS short, l.n AS long, s.i, ln(s.later / s."close") AS step, s.mean > l.mean * (1 + 1e-9) AS held
  FROM lengths s JOIN lengths l ON s.symbol = l.symbol AND s.i = l.i AND s.n < l.n WHERE s.i >= l.n AND s.later IS NOT NULL),
entries AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY symbol, short, long ORDER BY i), false) AS entered FROM tests)
SELECT symbol, short, long, count(*) AS bars, count(*) FILTER (held) AS held, count(*) FILTER (entered) AS trades,
       coalesce(sum(step) FILTER (held), 0) AS gain, sum(step) AS buy_and_hold
FROM entries GROUP BY ALL
