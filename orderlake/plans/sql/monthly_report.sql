-- over: layers
, g AS (
  SELECT date_trunc('month', d.full_date)::DATE AS month,
    CAST(sum(f.net_sales) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(f.order_quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT f.customer_key) AS unique_customers, count(DISTINCT f.order_id) AS orders
  FROM fact f
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY 1
), c AS (
  SELECT date_trunc('month', d.full_date)::DATE AS month, p.category_name, CAST(sum(f.net_sales) AS DECIMAL(22,2)) AS category_revenue
  FROM fact f
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY 1, 2
), top AS (
  SELECT month, category_name, category_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY category_revenue DESC NULLS FIRST, category_name ASC NULLS LAST) AS r FROM c
  ) WHERE r = 1
), j AS (
  SELECT g.*, top.category_name, top.category_revenue, lag(g.total_revenue, 12) OVER (ORDER BY g.month) AS prior
  FROM g JOIN top ON g.month = top.month
), u AS (
  SELECT *, CAST(total_revenue * 100 AS HUGEINT) AS ru, CAST(category_revenue * 100 AS HUGEINT) AS cu,
    CAST(prior * 100 AS HUGEINT) AS pu FROM j
)
SELECT month, total_revenue, total_quantity, unique_customers,
  CASE WHEN orders > 0 THEN CAST(sign(ru) * ((200 * abs(ru) + 100 * orders) // (200 * orders)) / 100 AS DECIMAL(22,2)) END AS avg_order_value,
  category_name AS top_category, category_revenue,
  CASE WHEN ru <> 0 THEN CAST(sign(cu) * sign(ru) * ((200 * abs(100 * cu) + abs(ru)) // (2 * abs(ru))) / 100 AS DECIMAL(12,2)) END AS category_contribution_pct,
  CASE WHEN pu <> 0 THEN CAST(sign(ru - pu) * sign(pu) * ((200 * abs(100 * (ru - pu)) + abs(pu)) // (2 * abs(pu))) / 100 AS DECIMAL(12,2)) END AS yoy_growth_pct
FROM u ORDER BY month DESC LIMIT 6
