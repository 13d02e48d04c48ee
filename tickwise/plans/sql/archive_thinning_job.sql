-- Bars of the last 7 days on their own, of the 7 days before in 10-minute windows, older ones by day.
WITH deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
placed AS (
  SELECT *, CASE WHEN ts >= TIMESTAMP '2026-02-25' THEN 'bar' WHEN ts >= TIMESTAMP '2026-02-18' THEN '10m' ELSE '1d' END AS resolution
  FROM deduped),
started AS (
  SELECT *, CASE resolution WHEN 'bar' THEN ts WHEN '10m' THEN time_bucket(INTERVAL 10 MINUTE, ts)
                            ELSE date_trunc('day', ts)::TIMESTAMP END AS start FROM placed)
SELECT symbol, resolution, start, arg_min_null("open", ts) AS "open", max(high) AS high, min(low) AS low,
       arg_max_null("close", ts) AS "close", sum(abs(volume)) AS volume, count(*) AS bars
FROM started GROUP BY ALL
