SELECT "Market", "Order_Region", count(*) AS row_count FROM order_lines_raw GROUP BY ALL
