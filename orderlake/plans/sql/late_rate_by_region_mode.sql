-- over: layers
, g AS (
  SELECT g.order_region, m.shipping_mode, count(*) AS total_order_items, count(*) FILTER (WHERE f.is_late_delivery) AS total_late_orders
  FROM fact f
  JOIN dim_geography g ON f.geography_key = g.geography_key
  JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
  WHERE NOT f.is_return_or_cancellation
  GROUP BY ALL
)
SELECT *, CAST((20000 * total_late_orders + total_order_items) // (2 * total_order_items) / 100 AS DECIMAL(5,2)) AS late_delivery_rate_pct FROM g
