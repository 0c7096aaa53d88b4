SELECT "Order_Id", count(DISTINCT "Order_Item_Id") AS line_items
FROM order_lines_raw GROUP BY "Order_Id"
ORDER BY line_items DESC, "Order_Id" ASC NULLS LAST LIMIT 10
