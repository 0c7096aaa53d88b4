-- over: layers, lines
, g AS (
  SELECT year, shipping_mode,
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
    count(*) FILTER (WHERE is_return_or_cancellation) AS return_count,
    CAST(sum(order_quantity) FILTER (WHERE NOT is_return_or_cancellation) AS BIGINT) AS valid_units,
    count(DISTINCT order_date_key) FILTER (WHERE NOT is_return_or_cancellation) AS valid_days
  FROM lines GROUP BY ALL
), o AS (
  SELECT year, shipping_mode, order_id,
    bool_or(COALESCE(shipping_delay_days > 0, FALSE)) AS late, bool_or(is_return_or_cancellation) AS flag
  FROM lines GROUP BY ALL
), ot AS (
  SELECT year, shipping_mode, count(*) FILTER (WHERE NOT late AND NOT flag) AS otif_orders,
    CAST(count(*) FILTER (WHERE NOT late AND NOT flag) AS DOUBLE) / count(*) AS otif_rate
  FROM o GROUP BY ALL
)
SELECT g.year, g.shipping_mode, total_sales, total_profit, total_order_items, total_orders, total_units_sold, total_customers,
  avg_lead_time, avg_shipping_delay, avg_discount, late_order_items, valid_lines, gross_sales, discount_impact, return_count,
  valid_units, valid_days,
  CASE WHEN COALESCE(CAST(total_sales AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(total_profit AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS profit_margin,
  CASE WHEN COALESCE(CAST(total_units_sold AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(total_sales AS DOUBLE) / CAST(total_units_sold AS DOUBLE) END AS avg_revenue_per_unit,
  CASE WHEN COALESCE(CAST(valid_lines AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(late_order_items AS DOUBLE) / CAST(valid_lines AS DOUBLE) END AS late_delivery_rate,
  1.0 - CASE WHEN COALESCE(CAST(valid_lines AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(late_order_items AS DOUBLE) / CAST(valid_lines AS DOUBLE) END AS on_time_rate,
  CASE WHEN COALESCE(CAST(total_order_items AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(return_count AS DOUBLE) / CAST(total_order_items AS DOUBLE) END AS return_rate,
  CASE WHEN COALESCE(CAST(valid_days AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(valid_units AS DOUBLE) / CAST(valid_days AS DOUBLE) END AS velocity,
  ot.otif_orders, ot.otif_rate
FROM g JOIN ot ON g.year IS NOT DISTINCT FROM ot.year AND g.shipping_mode IS NOT DISTINCT FROM ot.shipping_mode
