-- over: layers, lines
SELECT category_name, CAST(sum(discount_rate) AS DOUBLE) / count(discount_rate) AS avg_discount,
  CASE WHEN COALESCE(CAST(sum(net_sales) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(profit_per_order) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE) END AS profit_margin,
  CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales
FROM lines GROUP BY ALL
