SELECT "Delivery_Status",
  CASE WHEN regexp_full_match("Days_for_shipping_real", '\d+') AND regexp_full_match("Days_for_shipment_scheduled", '\d+')
    THEN TRY_CAST("Days_for_shipping_real" AS HUGEINT) > TRY_CAST("Days_for_shipment_scheduled" AS HUGEINT) END AS actually_late,
  count(*) AS row_count
FROM order_lines_raw GROUP BY ALL
