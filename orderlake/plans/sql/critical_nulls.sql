-- over: layers
SELECT count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR net_sales IS NULL) AS critical_null_rows FROM silver
