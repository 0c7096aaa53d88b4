SELECT count(*) AS total_rows,
  count(*) FILTER (WHERE "Order_Id" IS NULL) AS null_order_id,
  count(*) FILTER (WHERE "Customer_Id" IS NULL) AS null_customer_id,
  count(*) FILTER (WHERE "order_date" IS NULL) AS null_order_date,
  count(*) FILTER (WHERE "shipping_date" IS NULL) AS null_shipping_date,
  count(*) FILTER (WHERE "Sales" IS NULL) AS null_sales,
  count(*) FILTER (WHERE "Order_Item_Quantity" IS NULL) AS null_quantity,
  count(*) FILTER (WHERE "Order_Item_Product_Price" IS NULL) AS null_price,
  count(*) FILTER (WHERE "Delivery_Status" IS NULL) AS null_delivery_status,
  count(*) FILTER (WHERE "Customer_Zipcode" IS NULL) AS null_customer_zip,
  count(*) FILTER (WHERE "Order_Zipcode" IS NULL) AS null_order_zip
FROM order_lines_raw
