WITH v AS (
  SELECT "Late_delivery_risk",
    regexp_full_match("Days_for_shipping_real", '-?\d+(\.\d+)?') AND regexp_full_match("Days_for_shipment_scheduled", '-?\d+(\.\d+)?') AS both_num,
    CAST(CASE WHEN regexp_full_match("Days_for_shipping_real", '-?\d+(\.\d+)?') THEN "Days_for_shipping_real" END AS DECIMAL(30,10)) AS r,
    CAST(CASE WHEN regexp_full_match("Days_for_shipment_scheduled", '-?\d+(\.\d+)?') THEN "Days_for_shipment_scheduled" END AS DECIMAL(30,10)) AS s
  FROM order_lines_raw
), a AS (
  SELECT "Late_delivery_risk", count(*) FILTER (WHERE both_num AND r > s) AS late, count(*) FILTER (WHERE both_num) AS n
  FROM v GROUP BY ALL
)
SELECT "Late_delivery_risk", CASE WHEN n > 0 THEN CAST((20000 * late + n) // (2 * n) / 100 AS DECIMAL(5,2)) END AS pct_actually_late
FROM a
