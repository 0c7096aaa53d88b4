SELECT 'Delivery_Status' AS column_name, "Delivery_Status" AS value, count(*) AS row_count FROM order_lines_raw GROUP BY 2
UNION ALL SELECT 'Shipping_Mode', "Shipping_Mode", count(*) FROM order_lines_raw GROUP BY 2
UNION ALL SELECT 'Order_Status', "Order_Status", count(*) FROM order_lines_raw GROUP BY 2
UNION ALL SELECT 'Customer_Segment', "Customer_Segment", count(*) FROM order_lines_raw GROUP BY 2
