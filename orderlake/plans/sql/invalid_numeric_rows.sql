SELECT "Sales", "Product_Price", "Order_Item_Quantity", count(*) AS row_count
FROM order_lines_raw
WHERE ("Sales" IS NOT NULL AND NOT regexp_full_match("Sales", '-?\d+(\.\d+)?'))
   OR ("Product_Price" IS NOT NULL AND NOT regexp_full_match("Product_Price", '-?\d+(\.\d+)?'))
   OR ("Order_Item_Quantity" IS NOT NULL AND NOT regexp_full_match("Order_Item_Quantity", '-?\d+(\.\d+)?'))
GROUP BY ALL
