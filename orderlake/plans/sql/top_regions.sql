-- over: layers
, g AS (
  SELECT g.market, g.order_region, g.order_country, c.customer_segment,
    count(DISTINCT f.order_id) AS total_orders, count(*) AS total_order_items,
    CAST(sum(f.net_sales) AS DECIMAL(22,2)) AS total_sales, CAST(sum(f.profit_per_order) AS DECIMAL(22,2)) AS total_profit,
    sum(f.days_shipping_actual) AS ls, count(f.days_shipping_actual) AS ln,
    count(*) FILTER (WHERE f.is_late_delivery) AS late
  FROM fact f
  JOIN dim_geography g ON f.geography_key = g.geography_key
  JOIN dim_customer c ON f.customer_key = c.customer_key
  WHERE NOT f.is_return_or_cancellation
  GROUP BY ALL
)
, rp AS (
SELECT market, order_region, order_country, customer_segment, total_orders, total_order_items, total_sales, total_profit,
  CASE WHEN ln > 0 THEN CAST(sign(ls) * ((200 * abs(ls) + ln) // (2 * ln)) / 100 AS DECIMAL(10,2)) END AS avg_lead_time_days,
  CAST((20000 * late + total_order_items) // (2 * total_order_items) / 100 AS DECIMAL(5,2)) AS late_delivery_rate
FROM g
)
SELECT * FROM rp ORDER BY total_sales DESC NULLS LAST, market ASC NULLS LAST, order_region ASC NULLS LAST,
  order_country ASC NULLS LAST, customer_segment ASC NULLS LAST LIMIT 20
