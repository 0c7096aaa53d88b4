-- over: layers
, daily AS (SELECT order_date_key, CAST(sum(net_sales) AS DECIMAL(22,2)) AS daily_sales FROM fact GROUP BY 1)
SELECT d.full_date, daily.daily_sales,
  CAST(sum(daily.daily_sales) OVER (PARTITION BY d.year ORDER BY d.full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS sales_ytd,
  CAST(sum(daily.daily_sales) OVER (PARTITION BY d.year, d.month_num ORDER BY d.full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS sales_mtd
FROM dim_date d LEFT JOIN daily ON d.date_key = daily.order_date_key
