-- over: layers
, c AS (
  SELECT date_trunc('month', d.full_date)::DATE AS month, p.category_name, CAST(sum(f.net_sales) AS DECIMAL(22,2)) AS category_revenue
  FROM fact f
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY 1, 2
)
SELECT month, category_name, category_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY category_revenue DESC NULLS FIRST, category_name ASC NULLS LAST) AS r FROM c
) WHERE r = 1
