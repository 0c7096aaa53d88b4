-- over: layers
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_shipping_mode', count(*) FROM dim_shipping_mode
UNION ALL SELECT 'fact_order_items', count(*) FROM fact
