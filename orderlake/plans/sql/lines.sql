-- Fact lines with every dimension attribute, left-joined by key as the sliceable measures see them.
, lines AS (
  SELECT f.*, d.full_date, d.year, d.month_num, sd.year AS ship_year, sd.month_num AS ship_month,
    g.order_city, g.order_state, g.order_country, g.order_region, g.market,
    p.product_name, p.category_id, p.category_name, p.department_id, p.department_name,
    c.customer_segment, m.shipping_mode
  FROM fact f
  LEFT JOIN dim_date d ON f.order_date_key = d.date_key
  LEFT JOIN dim_date sd ON f.shipping_date_key = sd.date_key
  LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
  LEFT JOIN dim_product p ON f.product_key = p.product_key
  LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
)
