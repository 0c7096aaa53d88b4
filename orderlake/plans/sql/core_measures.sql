-- over: layers, lines
, g AS (
  SELECT year, month_num, market,
    CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(profit_per_order) AS DECIMAL(22,2)) AS total_profit,
    count(*) AS total_order_items,
    count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS total_orders,
    CAST(sum(order_quantity) AS BIGINT) AS total_units_sold,
    count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS total_customers,
    CAST(sum(days_shipping_actual) AS DOUBLE) / count(days_shipping_actual) AS avg_lead_time,
    CAST(sum(shipping_delay_days) AS DOUBLE) / count(shipping_delay_days) AS avg_shipping_delay,
    CAST(sum(discount_rate) AS DOUBLE) / count(discount_rate) AS avg_discount,
    count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS late_order_items,
    count(*) FILTER (WHERE NOT is_return_or_cancellation) AS valid_lines,
    CAST(sum(gross_sales) AS DECIMAL(22,2)) AS gross_sales, CAST(-sum(discount_amount) AS DECIMAL(22,2)) AS discount_impact,
    count(*) FILTER (WHERE is_return_or_cancellation) AS return_count
  FROM lines GROUP BY ALL
)
SELECT year, month_num, market, total_sales, total_profit, total_order_items, total_orders, total_units_sold, total_customers,
  CASE WHEN COALESCE(CAST(total_sales AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(total_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS profit_margin,
  avg_lead_time, avg_shipping_delay, avg_discount,
  CASE WHEN COALESCE(CAST(total_units_sold AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(total_sales AS DOUBLE) / CAST(total_units_sold AS DOUBLE) END AS avg_revenue_per_unit,
  late_order_items,
  CASE WHEN COALESCE(CAST(valid_lines AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(late_order_items AS DOUBLE) / CAST(valid_lines AS DOUBLE) END AS late_delivery_rate,
  1.0 - CASE WHEN COALESCE(CAST(valid_lines AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(late_order_items AS DOUBLE) / CAST(valid_lines AS DOUBLE) END AS on_time_rate,
  gross_sales, discount_impact, return_count,
  CASE WHEN COALESCE(CAST(total_order_items AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(return_count AS DOUBLE) / CAST(total_order_items AS DOUBLE) END AS return_rate
FROM g
