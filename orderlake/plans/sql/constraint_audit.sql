-- over: layers
SELECT 'fact_item_id_null' AS constraint_name, count(*) FILTER (WHERE order_item_id IS NULL) AS violations FROM fact
UNION ALL SELECT 'fact_item_id_repeated', count(*) - count(DISTINCT order_item_id) FROM fact
UNION ALL SELECT 'customer_key_null', count(*) FROM fact WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customer)
UNION ALL SELECT 'product_key_null', count(*) FROM fact WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_product)
UNION ALL SELECT 'geography_key_null', count(*) FROM fact WHERE geography_key IS NULL OR geography_key NOT IN (SELECT geography_key FROM dim_geography)
UNION ALL SELECT 'shipping_mode_key_null', count(*) FROM fact WHERE shipping_mode_key IS NULL OR shipping_mode_key NOT IN (SELECT shipping_mode_key FROM dim_shipping_mode)
UNION ALL SELECT 'order_date_key_unmatched', count(*) FROM fact WHERE order_date_key IS NULL OR order_date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL SELECT 'customer_attribute_conflicts', count(*) FROM (
  SELECT customer_id FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
  HAVING count(DISTINCT (customer_fname, customer_lname, customer_segment, customer_city, customer_state, customer_country)) > 1)
UNION ALL SELECT 'silver_order_id_null', count(*) FILTER (WHERE order_id IS NULL) FROM silver
UNION ALL SELECT 'silver_customer_id_null', count(*) FILTER (WHERE customer_id IS NULL) FROM silver
UNION ALL SELECT 'silver_net_sales_null', count(*) FILTER (WHERE net_sales IS NULL) FROM silver
