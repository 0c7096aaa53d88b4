WITH v AS (
  SELECT *,
    CASE WHEN regexp_full_match("Days_for_shipping_real", '\d+') THEN TRY_CAST("Days_for_shipping_real" AS HUGEINT) END AS r,
    CASE WHEN regexp_full_match("Days_for_shipment_scheduled", '\d+') THEN TRY_CAST("Days_for_shipment_scheduled" AS HUGEINT) END AS s,
    CASE WHEN regexp_full_match("Late_delivery_risk", '\d+') THEN TRY_CAST("Late_delivery_risk" AS HUGEINT) END AS l,
    CASE WHEN regexp_full_match("Order_Item_Quantity", '\d+') THEN TRY_CAST("Order_Item_Quantity" AS DECIMAL(9,0)) END AS q,
    CASE WHEN regexp_full_match("Sales", '-?\d+(\.\d+)?') THEN TRY_CAST("Sales" AS DECIMAL(38,18)) END AS sa,
    CASE WHEN regexp_full_match("Order_Item_Product_Price", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Product_Price" AS DECIMAL(16,6)) END AS p,
    CASE WHEN regexp_full_match("Order_Item_Discount_Rate", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Discount_Rate" AS DECIMAL(14,10)) END AS dr,
    CASE WHEN regexp_full_match("Order_Item_Discount", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Discount" AS DECIMAL(38,18)) END AS di,
    CAST(try_strptime(NULLIF(regexp_extract("order_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') AS DATE) AS od,
    CAST(try_strptime(NULLIF(regexp_extract("shipping_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') AS DATE) AS sd
  FROM order_lines_raw
)
SELECT 'categorical_variants_delivery_status' AS check_name, 'Consistency' AS check_category, count(DISTINCT "Delivery_Status") AS issue_count FROM v
UNION ALL SELECT 'categorical_variants_shipping_mode', 'Consistency', count(DISTINCT "Shipping_Mode") FROM v
UNION ALL SELECT 'categorical_variants_order_status', 'Consistency', count(DISTINCT "Order_Status") FROM v
UNION ALL SELECT 'late_delivery_risk_vs_actual_mismatch', 'Accuracy', count(*) FILTER (WHERE l = 0 AND r > s) FROM v
UNION ALL SELECT 'sales_formula_mismatch', 'Accuracy', count(*) FILTER (WHERE round(sa, 2) <> round(p * q * (1 - dr), 2)) FROM v
UNION ALL SELECT 'shipping_before_order_date', 'Accuracy', count(*) FILTER (WHERE sd < od) FROM v
UNION ALL SELECT 'sales_column_is_gross_not_net', 'Accuracy', count(*) FILTER (WHERE round(di, 2) > 0) FROM v
