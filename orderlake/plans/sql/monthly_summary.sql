-- over: layers
, g AS (
  SELECT date_trunc('month', d.full_date)::DATE AS month,
    CAST(sum(f.net_sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(f.order_quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT f.customer_key) AS unique_customers, count(DISTINCT f.order_id) AS orders
  FROM fact f
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY 1
)
SELECT month, total_revenue, total_quantity, unique_customers,
  CASE WHEN orders > 0 THEN CAST(sign(ru) * ((2000000 * abs(ru) + 100 * orders) // (200 * orders)) / 1000000 AS DECIMAL(28,6)) END AS revenue_per_order
FROM (SELECT *, CAST(total_revenue * 100 AS HUGEINT) AS ru FROM g)
