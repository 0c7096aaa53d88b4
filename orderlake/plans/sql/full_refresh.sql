-- over: layers
SELECT
  (SELECT count(*) FROM order_lines_raw) AS bronze_rows,
  (SELECT count(*) FROM silver) AS silver_rows,
  (SELECT count(*) FROM quarantine) AS excluded_rows,
  (SELECT count(*) FROM order_lines_raw) - (SELECT count(*) FROM silver) - (SELECT count(*) FROM quarantine) AS dedup_removed,
  (SELECT count(*) FROM fact) AS fact_rows,
  (SELECT sum(net_sales) FROM silver) AS silver_net_sales,
  (SELECT sum(net_sales) FROM fact) AS fact_net_sales,
  (SELECT count(*) FROM dim_date) AS calendar_rows,
  (SELECT count(*) FROM dim_customer) AS customer_rows,
  (SELECT count(*) FROM dim_product) AS product_rows,
  (SELECT count(*) FROM dim_geography) AS geography_rows,
  (SELECT count(*) FROM dim_shipping_mode) AS shipping_mode_rows
