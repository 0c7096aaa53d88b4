-- over: layers
, v AS (
  SELECT * FROM silver WHERE NOT is_return_or_cancellation
), a AS (
  SELECT count(*) AS n, avg(CAST(is_late_delivery AS INT)) AS r FROM v
), u AS (
  SELECT 'shipping_mode' AS attribute, shipping_mode AS value, count(*) AS n, avg(CAST(is_late_delivery AS INT)) AS rate FROM v GROUP BY ALL
  UNION ALL
  SELECT 'market' AS attribute, market AS value, count(*) AS n, avg(CAST(is_late_delivery AS INT)) AS rate FROM v GROUP BY ALL
  UNION ALL
  SELECT 'order_region' AS attribute, order_region AS value, count(*) AS n, avg(CAST(is_late_delivery AS INT)) AS rate FROM v GROUP BY ALL
  UNION ALL
  SELECT 'customer_segment' AS attribute, customer_segment AS value, count(*) AS n, avg(CAST(is_late_delivery AS INT)) AS rate FROM v GROUP BY ALL
  UNION ALL
  SELECT 'department_name' AS attribute, department_name AS value, count(*) AS n, avg(CAST(is_late_delivery AS INT)) AS rate FROM v GROUP BY ALL
  UNION ALL
  SELECT 'category_name' AS attribute, category_name AS value, count(*) AS n, avg(CAST(is_late_delivery AS INT)) AS rate FROM v GROUP BY ALL
), s AS (
  SELECT attribute, count(*) AS n_values, min(rate) AS lowest_rate, max(rate) AS highest_rate,
    CAST(round(CASE WHEN any_value(a.r) IN (0, 1) THEN 0 ELSE sum(u.n * (rate - a.r) ** 2) / any_value(a.n * a.r * (1 - a.r)) END, 6) AS DECIMAL(7,6)) AS explained_share
  FROM u, a GROUP BY attribute
)
SELECT *, rank() OVER (ORDER BY explained_share DESC) AS driver_rank FROM s
