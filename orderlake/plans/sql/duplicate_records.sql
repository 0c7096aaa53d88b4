SELECT "Order_Item_Id", "Order_Id", "Customer_Id", "order_date", "Sales", count(*) AS occurrence_count
FROM order_lines_raw GROUP BY ALL HAVING count(*) > 1
