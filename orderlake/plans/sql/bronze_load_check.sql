SELECT count(*) AS total_rows, count(*) FILTER (WHERE "Order_Id" IS NULL) AS null_order_id_rows
FROM order_lines_raw
