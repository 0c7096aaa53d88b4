-- over: layers
SELECT count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key,
  count(*) FILTER (WHERE product_key IS NULL) AS null_product_key,
  count(*) FILTER (WHERE geography_key IS NULL) AS null_geography_key,
  count(*) FILTER (WHERE shipping_mode_key IS NULL) AS null_shipping_mode_key,
  count(*) FILTER (WHERE order_date_key IS NULL) AS null_order_date_key
FROM fact
