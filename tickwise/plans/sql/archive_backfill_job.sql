-- Bars that the message log holds and the archive lacks.
WITH msg AS (
  SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "value", decode("value") AS txt
  FROM tick_messages),
doc AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN json_type(txt) END AS doc_type FROM msg),
fields AS (
  SELECT *, CASE WHEN doc_type = 'OBJECT' THEN json_keys(txt) END AS top_keys,
         CASE WHEN doc_type = 'OBJECT' THEN json_type(txt, '$.priceData') END AS p_type,
         CASE WHEN doc_type = 'OBJECT' THEN json_type(txt, '$.timestamp') END AS t_type,
         CASE WHEN doc_type = 'OBJECT' THEN json_extract_string(txt, '$.timestamp') END AS t_text,
         CASE WHEN doc_type = 'OBJECT' THEN json_extract_string(txt, '$.symbol') END AS sym
  FROM doc),
prices AS (
  SELECT *, CASE WHEN p_type = 'OBJECT' THEN json_keys(txt, '$.priceData') END AS p_keys,
         CASE WHEN p_type = 'OBJECT' THEN json_type(txt, '$.priceData.open') END AS open_t,
         CASE WHEN p_type = 'OBJECT' THEN json_extract_string(txt, '$.priceData.open') END AS open_s,
         CASE WHEN p_type = 'OBJECT' THEN json_type(txt, '$.priceData.high') END AS high_t,
         CASE WHEN p_type = 'OBJECT' THEN json_extract_string(txt, '$.priceData.high') END AS high_s,
         CASE WHEN p_type = 'OBJECT' THEN json_type(txt, '$.priceData.low') END AS low_t,
         CASE WHEN p_type = 'OBJECT' THEN json_extract_string(txt, '$.priceData.low') END AS low_s,
         CASE WHEN p_type = 'OBJECT' THEN json_type(txt, '$.priceData.close') END AS close_t,
         CASE WHEN p_type = 'OBJECT' THEN json_extract_string(txt, '$.priceData.close') END AS close_s,
         CASE WHEN p_type = 'OBJECT' THEN json_type(txt, '$.priceData.volume') END AS volume_t,
         CASE WHEN p_type = 'OBJECT' THEN json_extract_string(txt, '$.priceData.volume') END AS volume_s
  FROM fields),
checked AS (
  SELECT *,
    CASE WHEN t_type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN epoch_ms(CAST(t_text AS BIGINT))
         WHEN t_type = 'VARCHAR' AND regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(t_text, '%Y-%m-%d %H:%M:%S') END AS t_value,
    CASE
      WHEN doc_type IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
      WHEN len(list_filter(top_keys, lambda k: k NOT IN ('symbol', 'timestamp', 'priceData'))) > 0
        OR len(list_filter(coalesce(p_keys, []), lambda k: k NOT IN ('close', 'high', 'low', 'open', 'volume'))) > 0
        THEN 'unknown_field'
      WHEN p_type IS DISTINCT FROM 'OBJECT' THEN 'missing_prices'
      WHEN NOT ((open_t IS NULL OR open_t IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (open_t = 'VARCHAR' AND (regexp_full_match(open_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR open_s = 'NaN'))) AND (high_t IS NULL OR high_t IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (high_t = 'VARCHAR' AND (regexp_full_match(high_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR high_s = 'NaN'))) AND (low_t IS NULL OR low_t IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (low_t = 'VARCHAR' AND (regexp_full_match(low_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR low_s = 'NaN'))) AND (close_t IS NULL OR close_t IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (close_t = 'VARCHAR' AND (regexp_full_match(close_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR close_s = 'NaN'))) AND (volume_t IS NULL OR volume_t IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') OR (volume_t = 'VARCHAR' AND (regexp_full_match(volume_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') OR volume_s = 'NaN')))) THEN 'bad_number'
    END AS early_error
  FROM prices),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", "value",
    coalesce(early_error, CASE
      WHEN t_type IS NULL OR t_type = 'NULL' THEN NULL
      WHEN t_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'VARCHAR') AND t_value IS NOT NULL THEN NULL
      ELSE 'bad_timestamp' END) AS error,
    sym, t_value, open_s, high_s, low_s, close_s, volume_s
  FROM checked),
ticks_out AS (
  SELECT topic, "partition", "offset", "timestamp", "value", error,
         CASE WHEN error IS NULL THEN sym END AS symbol,
         CASE WHEN error IS NULL THEN t_value END AS ts,
         CASE WHEN error IS NULL THEN coalesce(try_cast(open_s AS DOUBLE), 0.0) END AS "open", CASE WHEN error IS NULL THEN coalesce(try_cast(high_s AS DOUBLE), 0.0) END AS "high", CASE WHEN error IS NULL THEN coalesce(try_cast(low_s AS DOUBLE), 0.0) END AS "low", CASE WHEN error IS NULL THEN coalesce(try_cast(close_s AS DOUBLE), 0.0) END AS "close", CASE WHEN error IS NULL THEN coalesce(try_cast(volume_s AS DOUBLE), 0.0) END AS "volume"
  FROM decoded),
bars AS (
  SELECT symbol, ts, "open", high, low, "close", volume, "timestamp" AS arrival_ts FROM ticks_out
  WHERE error IS NULL AND symbol IS NOT NULL AND ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY "timestamp" DESC, "close" DESC, "open" DESC, high DESC, low DESC,
          volume DESC) = 1)
SELECT * FROM bars b
WHERE NOT EXISTS (SELECT 1 FROM ticks t WHERE t.symbol = b.symbol AND timezone('UTC', t.ts) = b.ts)
