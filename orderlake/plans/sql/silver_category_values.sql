-- over: layers
SELECT 'delivery_status' AS column_name, delivery_status AS value, count(*) AS row_count FROM silver GROUP BY 2
UNION ALL SELECT 'shipping_mode', shipping_mode, count(*) FROM silver GROUP BY 2
