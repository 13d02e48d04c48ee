-- 20-bar mean of close with bands two population standard deviations away.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (SELECT symbol, ts, "close" FROM deduped WHERE "close" > 0 AND NOT isnan("close")),
b AS (SELECT symbol, ts, "close", row_number() OVER w AS n, avg("close") OVER f AS sma, stddev_pop("close") OVER f AS sd
      FROM valid WINDOW w AS (PARTITION BY symbol ORDER BY ts),
                        f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, "close", sma, sma + 2 * sd AS upper, sma - 2 * sd AS lower FROM b WHERE n >= 20
