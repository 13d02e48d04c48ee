-- The worst twentieth of each watchlist's past hours.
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
hours AS (SELECT symbol, date_trunc('hour', ts)::TIMESTAMP AS hour, arg_max("close", ts) AS "close" FROM clean
          WHERE ts < TIMESTAMP '2026-03-04' GROUP BY ALL),
returns AS (SELECT a.symbol, a.hour, a."close" / b."close" - 1 AS r
            FROM hours a JOIN hours b ON a.symbol = b.symbol AND a.hour = b.hour + INTERVAL 1 HOUR),
members AS (SELECT DISTINCT watchlist_id, symbol FROM watchlists
            WHERE timezone('UTC', added_at) <= TIMESTAMP '2026-03-04'
              AND (removed_at IS NULL OR timezone('UTC', removed_at) > TIMESTAMP '2026-03-04')),
of_list AS (SELECT watchlist_id, hour, avg(r) AS r FROM members JOIN returns USING (symbol) GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY watchlist_id ORDER BY r) AS place,
                  count(*) OVER (PARTITION BY watchlist_id) AS hours FROM of_list),
worst AS (SELECT watchlist_id, any_value(hours) AS hours, max(r) AS bad_hour, avg(r) AS worst_mean
          FROM placed WHERE place <= (hours + 19) // 20 GROUP BY ALL)
SELECT watchlist_id, members, coalesce(hours, 0) AS hours, bad_hour, worst_mean
FROM (SELECT watchlist_id, count(*) AS members FROM members GROUP BY ALL) LEFT JOIN worst USING (watchlist_id)
