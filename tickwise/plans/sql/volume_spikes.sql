-- Bars whose absolute volume exceeds ten times the median of the previous sixty bars.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
v AS (SELECT symbol, ts, abs(volume) AS abs_volume FROM deduped WHERE volume IS NOT NULL AND NOT isnan(volume)),
b AS (SELECT symbol, ts, abs_volume, row_number() OVER w AS n,
             median(abs_volume) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS baseline
      FROM v WINDOW w AS (PARTITION BY symbol ORDER BY ts))
SELECT symbol, ts, abs_volume, baseline FROM b WHERE n > 60 AND abs_volume > 10 * baseline
