-- over: layers
, g AS (
  SELECT m.shipping_mode, f.delivery_status, count(*) AS row_count
  FROM fact f JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
  WHERE NOT f.is_return_or_cancellation
  GROUP BY ALL
), t AS (SELECT *, sum(row_count) OVER (PARTITION BY shipping_mode) AS mode_total FROM g)
SELECT shipping_mode, delivery_status, row_count,
  CAST((20000 * row_count + mode_total) // (2 * mode_total) / 100 AS DECIMAL(5,2)) AS pct_of_mode
FROM t
