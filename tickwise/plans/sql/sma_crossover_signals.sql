-- Golden and death crosses of the 5-bar and 20-bar moving averages of close.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
valid AS (SELECT symbol, ts, "close" FROM deduped WHERE "close" > 0 AND NOT isnan("close")),
m AS (SELECT symbol, ts, row_number() OVER w AS n,
             avg("close") OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sma5,
             avg("close") OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma20
      FROM valid WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
p AS (SELECT *, lag(sma5) OVER w AS p5, lag(sma20) OVER w AS p20 FROM m WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, sma5, sma20,
       CASE WHEN sma5 > sma20 AND p5 <= p20 THEN 'golden' ELSE 'death' END AS signal
FROM p WHERE n >= 21 AND ((sma5 > sma20 AND p5 <= p20) OR (sma5 < sma20 AND p5 >= p20))
