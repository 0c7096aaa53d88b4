-- over: layers, lines
, m AS (
  SELECT year, month_num, count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS total_orders
  FROM lines WHERE year IS NOT NULL GROUP BY ALL
)
SELECT m.year, m.month_num, m.total_orders, COALESCE(p.total_orders, 0) AS orders_py,
  CASE WHEN COALESCE(CAST(COALESCE(p.total_orders, 0) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(m.total_orders - COALESCE(p.total_orders, 0) AS DOUBLE) / CAST(COALESCE(p.total_orders, 0) AS DOUBLE) END AS orders_yoy
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month_num = m.month_num
