-- over: layers
, g AS (
  SELECT p.category_name, p.department_name, d.year, d.month_num,
    count(DISTINCT f.order_date_key) AS active_days, CAST(sum(f.order_quantity) AS BIGINT) AS total_units_sold,
    CAST(sum(f.net_sales) AS DECIMAL(22,2)) AS total_sales
  FROM fact f
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  WHERE NOT f.is_return_or_cancellation
  GROUP BY ALL
)
, pv AS (
SELECT category_name, department_name, year, month_num, active_days, total_units_sold,
  CAST(sign(total_units_sold) * ((200 * abs(total_units_sold) + active_days) // (2 * active_days)) / 100 AS DECIMAL(14,2)) AS sales_velocity_unit_per_day,
  total_sales,
  CAST(rank() OVER (PARTITION BY year, month_num ORDER BY total_sales DESC NULLS FIRST) AS INTEGER) AS category_rank_by_sales
FROM g
)
SELECT * FROM pv WHERE category_rank_by_sales <= 5
