-- One row per tick and basic bar rule it breaks.
WITH t AS (
  SELECT symbol, timezone('UTC', ts) AS ts, timezone('UTC', arrival_ts) AS arrival_ts,
         "open", high, low, "close", volume,
         CASE WHEN NOT isnan("open") THEN "open" END AS o, CASE WHEN NOT isnan(high) THEN high END AS h,
         CASE WHEN NOT isnan(low) THEN low END AS l, CASE WHEN NOT isnan("close") THEN "close" END AS c
  FROM ticks),
rules AS (
  SELECT symbol, ts, arrival_ts, unnest([
    CASE WHEN symbol IS NULL OR ts IS NULL OR "open" IS NULL OR high IS NULL OR low IS NULL OR "close" IS NULL
              OR volume IS NULL OR arrival_ts IS NULL THEN 'null_field' END,
    CASE WHEN coalesce(isnan("open"), false) OR coalesce(isnan(high), false) OR coalesce(isnan(low), false)
              OR coalesce(isnan("close"), false) OR coalesce(isnan(volume), false) THEN 'nan_value' END,
    CASE WHEN coalesce(o <= 0, false) OR coalesce(h <= 0, false) OR coalesce(l <= 0, false) OR coalesce(c <= 0, false)
         THEN 'non_positive_price' END,
    CASE WHEN coalesce(h < l, false) THEN 'high_below_low' END,
    CASE WHEN coalesce(o > h, false) OR coalesce(o < l, false) OR coalesce(c > h, false) OR coalesce(c < l, false)
         THEN 'outside_range' END,
    CASE WHEN coalesce(ts < TIMESTAMP '2026-02-02 00:00:00' OR ts >= TIMESTAMP '2026-03-04 00:00:00', false)
         THEN 'ts_outside_span' END,
    CASE WHEN coalesce(arrival_ts < ts, false) THEN 'arrival_before_ts' END,
    CASE WHEN coalesce(symbol <> upper(trim(symbol, E' \t\n\r\x0B\x0C')), false) THEN 'bad_symbol' END
  ]) AS rule FROM t)
SELECT symbol, ts, arrival_ts, rule FROM rules WHERE rule IS NOT NULL
