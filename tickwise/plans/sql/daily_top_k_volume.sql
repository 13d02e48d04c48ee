-- The five symbols with the largest absolute volume on each UTC day.
WITH daily AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, symbol, sum(abs(volume)) AS total_volume
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL
  GROUP BY ALL),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY total_volume DESC, symbol ASC) AS INTEGER) AS rank,
         symbol, total_volume
  FROM daily)
SELECT * FROM ranked WHERE rank <= 5
