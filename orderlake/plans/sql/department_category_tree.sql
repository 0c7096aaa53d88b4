-- over: layers, lines
SELECT CAST(CASE grouping(department_name, category_name) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  department_name, category_name, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
  CAST(sum(order_quantity) AS BIGINT) AS total_units, count(*) AS lines
FROM lines GROUP BY ROLLUP (department_name, category_name)
