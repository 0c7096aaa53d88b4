WITH v AS (
  SELECT TRY_CAST("Days_for_shipping_real" AS HUGEINT) AS r, TRY_CAST("Days_for_shipment_scheduled" AS HUGEINT) AS s,
    TRY_CAST("Late_delivery_risk" AS HUGEINT) AS l
  FROM order_lines_raw
  WHERE regexp_full_match("Days_for_shipping_real", '\d+') AND regexp_full_match("Days_for_shipment_scheduled", '\d+')
    AND regexp_full_match("Late_delivery_risk", '\d+')
), a AS (
  SELECT count(*) AS total_valid_rows, count(*) FILTER (WHERE l = 0 AND r > s) AS risk_0_but_actually_late FROM v
)
SELECT total_valid_rows, risk_0_but_actually_late,
  CASE WHEN total_valid_rows > 0 THEN CAST((20000 * risk_0_but_actually_late + total_valid_rows) // (2 * total_valid_rows) / 100 AS DECIMAL(5,2)) END AS pct_mismatch
FROM a
