SELECT "Order_Item_Id", count(*) AS occurrence_count
FROM order_lines_raw GROUP BY "Order_Item_Id" HAVING count(*) > 1
