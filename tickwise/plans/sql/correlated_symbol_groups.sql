-- Symbols joined by chains of strong (|corr| >= 0.8) return correlations, with group id and size.
WITH RECURSIVE deduped AS (
  SELECT symbol, timezone('UTC', ts) AS ts, "open", high, low, "close", volume, timezone('UTC', arrival_ts) AS arrival_ts
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY arrival_ts DESC NULLS LAST, "close" DESC NULLS LAST,
          "open" DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, volume DESC NULLS LAST) = 1),
mc AS (SELECT symbol, date_trunc('minute', ts) AS minute, arg_max("close", ts) AS mclose
       FROM deduped WHERE "close" > 0 AND NOT isnan("close") GROUP BY ALL),
r AS (SELECT a.symbol, a.minute, ln(a.mclose / b.mclose) AS ret
      FROM mc a JOIN mc b ON a.symbol = b.symbol AND b.minute = a.minute - INTERVAL 1 MINUTE),
corr AS (
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS n, corr(x.ret, y.ret) AS corr
FROM r x JOIN r y ON x.minute = y.minute AND x.symbol < y.symbol
GROUP BY ALL HAVING count(*) >= 30 AND var_pop(x.ret) > 0 AND var_pop(y.ret) > 0),
links AS (SELECT symbol_a AS a, symbol_b AS b FROM corr WHERE abs(corr) >= 0.8
          UNION SELECT symbol_b, symbol_a FROM corr WHERE abs(corr) >= 0.8),
reach(node, other) AS (
  SELECT a, a FROM links
  UNION
  SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT node AS symbol, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reach GROUP BY node
