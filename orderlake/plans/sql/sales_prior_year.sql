-- over: layers, lines
, m AS (SELECT year, month_num, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales FROM lines WHERE year IS NOT NULL GROUP BY ALL)
SELECT m.year, m.month_num, m.total_sales, p.total_sales AS sales_py,
  CASE WHEN COALESCE(CAST(p.total_sales AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(m.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) END AS sales_yoy
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month_num = m.month_num
