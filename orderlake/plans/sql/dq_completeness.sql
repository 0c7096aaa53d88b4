SELECT check_name, 'Completeness' AS check_category, issue_count FROM (
  SELECT 'null_order_id' AS check_name, count(*) FILTER (WHERE "Order_Id" IS NULL) AS issue_count FROM order_lines_raw
  UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE "Order_Customer_Id" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_order_date', count(*) FILTER (WHERE "order_date" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_shipping_date', count(*) FILTER (WHERE "shipping_date" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_sales', count(*) FILTER (WHERE "Sales" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE "Order_Item_Quantity" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_product_price', count(*) FILTER (WHERE "Order_Item_Product_Price" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_delivery_status', count(*) FILTER (WHERE "Delivery_Status" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_order_zipcode', count(*) FILTER (WHERE "Order_Zipcode" IS NULL) FROM order_lines_raw
  UNION ALL SELECT 'null_customer_zipcode', count(*) FILTER (WHERE "Customer_Zipcode" IS NULL) FROM order_lines_raw
)
