-- over: batch layers
, m AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_num, count(*) AS total_order_items,
    count(*) FILTER (WHERE is_late_delivery) AS total_late_orders
  FROM silver WHERE NOT is_return_or_cancellation GROUP BY ALL
)
SELECT *, CAST((20000 * total_late_orders + total_order_items) // (2 * total_order_items) / 100 AS DECIMAL(5,2)) AS late_delivery_rate_pct FROM m
