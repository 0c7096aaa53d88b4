-- over: layers, lines
, m AS (
  SELECT shipping_mode,
    CASE WHEN COALESCE(CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS late_delivery_rate,
    CAST(sum(shipping_delay_days) AS DOUBLE) / count(shipping_delay_days) AS avg_shipping_delay,
    CASE WHEN COALESCE(CAST(sum(net_sales) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(profit_per_order) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE) END AS profit_margin,
    CAST(sum(discount_rate) AS DOUBLE) / count(discount_rate) AS avg_discount,
    count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS total_orders
  FROM lines GROUP BY ALL
)
SELECT *, CASE WHEN COALESCE(CAST((SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM lines) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(total_orders AS DOUBLE) / CAST((SELECT count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) FROM lines) AS DOUBLE) END AS order_share
FROM m
