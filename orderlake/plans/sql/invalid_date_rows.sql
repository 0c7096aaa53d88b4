SELECT "order_date", "shipping_date", count(*) AS row_count
FROM order_lines_raw
WHERE ("order_date" IS NOT NULL AND NOT regexp_matches("order_date", '^\d{1,2}/\d{1,2}/\d{4}'))
   OR ("shipping_date" IS NOT NULL AND NOT regexp_matches("shipping_date", '^\d{1,2}/\d{1,2}/\d{4}'))
GROUP BY ALL
