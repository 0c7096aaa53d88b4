-- over: layers, lines
, m AS (
  SELECT year, month_num, GROUPING(market) = 1 AS all_markets, market, GROUPING(customer_segment) = 1 AS all_segments, customer_segment,
    CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales, count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS total_orders
  FROM lines
  GROUP BY GROUPING SETS ((year, month_num, market, customer_segment), (year, month_num, market), (year, month_num, customer_segment), (year, month_num))
), c AS (
  SELECT m.*, p.total_sales AS sales_py, COALESCE(p.total_orders, 0) AS orders_py,
    (SELECT CAST(sum(y.total_sales) AS DECIMAL(22,2)) FROM m y WHERE y.year = m.year AND y.month_num <= m.month_num AND y.all_markets = m.all_markets
      AND y.all_segments = m.all_segments AND y.market IS NOT DISTINCT FROM m.market AND y.customer_segment IS NOT DISTINCT FROM m.customer_segment) AS sales_ytd
  FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month_num = m.month_num AND p.all_markets = m.all_markets AND p.all_segments = m.all_segments
    AND p.market IS NOT DISTINCT FROM m.market AND p.customer_segment IS NOT DISTINCT FROM m.customer_segment
)
SELECT year, month_num, all_markets, market, all_segments, customer_segment, total_sales, sales_py,
  CASE WHEN COALESCE(sales_py, 0) = 0 THEN 0 ELSE CAST(total_sales - sales_py AS DOUBLE) / CAST(sales_py AS DOUBLE) END AS sales_yoy,
  sales_ytd, total_orders, orders_py,
  CASE WHEN orders_py = 0 THEN 0 ELSE CAST(total_orders - orders_py AS DOUBLE) / orders_py END AS orders_yoy
FROM c
