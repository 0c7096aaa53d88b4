SELECT 'duplicate_order_item_id' AS check_name, 'Uniqueness' AS check_category,
  count(*) - count(DISTINCT "Order_Item_Id") AS issue_count FROM order_lines_raw
UNION ALL SELECT 'full_row_duplicates', 'Uniqueness',
  (SELECT count(*) FROM order_lines_raw) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_raw))
UNION ALL SELECT 'non_numeric_sales', 'Validity',
  count(*) FILTER (WHERE "Sales" IS NOT NULL AND NOT regexp_full_match("Sales", '-?\d+(\.\d+)?')) FROM order_lines_raw
UNION ALL SELECT 'non_numeric_quantity', 'Validity',
  count(*) FILTER (WHERE "Order_Item_Quantity" IS NOT NULL AND NOT regexp_full_match("Order_Item_Quantity", '-?\d+')) FROM order_lines_raw
UNION ALL SELECT 'invalid_order_date_format', 'Validity',
  count(*) FILTER (WHERE "order_date" IS NOT NULL AND NOT regexp_matches("order_date", '^\d{1,2}/\d{1,2}/\d{4}')) FROM order_lines_raw
UNION ALL SELECT 'negative_quantity_or_sales', 'Validity',
  count(*) FILTER (WHERE (regexp_full_match("Order_Item_Quantity", '-?\d+') AND TRY_CAST("Order_Item_Quantity" AS DECIMAL(38,10)) < 0)
    OR (regexp_full_match("Sales", '-?\d+(\.\d+)?') AND TRY_CAST("Sales" AS DECIMAL(38,10)) < 0)) FROM order_lines_raw
