-- over: layers, lines
, c AS (
  SELECT category_name, CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
    CASE WHEN COALESCE(CAST(count(DISTINCT order_date_key) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(order_quantity) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(DISTINCT order_date_key) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS velocity
  FROM lines GROUP BY ALL
)
SELECT category_name, total_sales, CAST(rank() OVER (ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS sales_rank,
  CASE WHEN COALESCE(CAST((SELECT sum(net_sales) FROM fact) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(total_sales AS DOUBLE) / CAST((SELECT sum(net_sales) FROM fact) AS DOUBLE) END AS sales_share,
  velocity
FROM c
