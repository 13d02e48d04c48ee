-- Daily first open, last close, return, bars and volume per symbol.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
daily AS (
  SELECT symbol, CAST(ts AS DATE) AS day, arg_min_null("open", ts) AS first_open, arg_max_null("close", ts) AS last_close,
         count(*) AS bars, sum(abs(volume)) AS total_volume
  FROM deduped GROUP BY ALL)
SELECT symbol, day, first_open, last_close,
       CASE WHEN first_open > 0 AND NOT isnan(first_open) AND last_close > 0 AND NOT isnan(last_close)
            THEN last_close / first_open - 1 END AS day_return, bars, total_volume
FROM daily
