-- over: layers
, x AS (
  SELECT f.*, od.full_date AS order_date, sd.full_date AS shipping_date, g.market, g.order_country, m.shipping_mode
  FROM fact f
  JOIN dim_geography g ON f.geography_key = g.geography_key
  JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
  JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_date od ON f.order_date_key = od.date_key
  JOIN dim_date sd ON f.shipping_date_key = sd.date_key
)
SELECT order_id, min(order_date) AS order_date, min(shipping_date) AS shipping_date, min(market) AS market,
  min(order_country) AS order_country, min(shipping_mode) AS shipping_mode, count(*) AS lines,
  CAST(sum(order_quantity) AS BIGINT) AS units, CAST(sum(net_sales) AS DECIMAL(22,2)) AS net_sales,
  CAST(sum(profit_per_order) AS DECIMAL(22,2)) AS profit, bool_or(is_late_delivery) AS any_late,
  bool_or(is_return_or_cancellation) AS any_return,
  NOT bool_or(COALESCE(shipping_delay_days > 0, FALSE)) AND NOT bool_or(is_return_or_cancellation) AS otif
FROM x GROUP BY order_id
