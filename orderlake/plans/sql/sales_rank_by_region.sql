-- over: layers, lines
, m AS (SELECT year, order_region, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales FROM lines WHERE year IS NOT NULL GROUP BY ALL)
SELECT year, order_region, total_sales, CAST(rank() OVER (PARTITION BY year ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank FROM m
