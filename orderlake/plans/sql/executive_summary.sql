-- over: layers, lines
, o AS (
  SELECT year, order_id, bool_or(COALESCE(shipping_delay_days > 0, FALSE)) AS late, bool_or(is_return_or_cancellation) AS flag
  FROM lines WHERE year IS NOT NULL GROUP BY ALL
), oy AS (SELECT year, CAST(count(*) FILTER (WHERE NOT late AND NOT flag) AS DOUBLE) / count(*) AS otif_rate FROM o GROUP BY year),
y AS (
  SELECT year, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
    count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS total_orders,
    CASE WHEN COALESCE(CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS late_delivery_rate,
    CASE WHEN COALESCE(CAST(sum(net_sales) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(profit_per_order) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE) END AS profit_margin
  FROM lines WHERE year IS NOT NULL GROUP BY year
), a AS (SELECT y.year, y.total_sales, y.total_orders, oy.otif_rate, y.late_delivery_rate, y.profit_margin FROM y JOIN oy ON y.year = oy.year)
SELECT a.*,
  CASE WHEN COALESCE(CAST(p.total_sales AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(a.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS sales_yoy,
  CASE WHEN COALESCE(CAST(p.total_orders AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(a.total_orders - p.total_orders AS DOUBLE) / CAST(p.total_orders AS DOUBLE) END AS orders_yoy,
  CASE WHEN COALESCE(p.otif_rate, 0) = 0 THEN 0 ELSE (a.otif_rate - p.otif_rate) / p.otif_rate END AS otif_rate_yoy,
  CASE WHEN COALESCE(p.late_delivery_rate, 0) = 0 THEN 0 ELSE (a.late_delivery_rate - p.late_delivery_rate) / p.late_delivery_rate END AS late_rate_yoy,
  CASE WHEN COALESCE(p.profit_margin, 0) = 0 THEN 0 ELSE (a.profit_margin - p.profit_margin) / p.profit_margin END AS profit_margin_yoy
FROM a LEFT JOIN a p ON p.year = a.year - 1
