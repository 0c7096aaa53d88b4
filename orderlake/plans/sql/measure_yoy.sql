-- over: layers, lines
, o AS (
  SELECT year, order_id, bool_or(COALESCE(shipping_delay_days > 0, FALSE)) AS late, bool_or(is_return_or_cancellation) AS flag
  FROM lines WHERE year IS NOT NULL GROUP BY ALL
), oy AS (SELECT year, CAST(count(*) FILTER (WHERE NOT late AND NOT flag) AS DOUBLE) / count(*) AS otif_rate FROM o GROUP BY year),
y AS (
  SELECT year,
    CAST(sum(discount_rate) AS DOUBLE) / count(discount_rate) AS avg_discount,
    CASE WHEN COALESCE(CAST(sum(order_quantity) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(net_sales) AS DOUBLE) / CAST(sum(order_quantity) AS DOUBLE) END AS avg_revenue_per_unit,
    CAST(sum(shipping_delay_days) AS DOUBLE) / count(shipping_delay_days) AS avg_shipping_delay,
    CASE WHEN COALESCE(CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS late_delivery_rate,
    1.0 - CASE WHEN COALESCE(CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS on_time_rate,
    CASE WHEN COALESCE(CAST(sum(net_sales) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(profit_per_order) AS DOUBLE) / CAST(sum(net_sales) AS DOUBLE) END AS profit_margin,
    CASE WHEN COALESCE(CAST(count(*) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_return_or_cancellation) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS return_rate,
    CAST(sum(profit_per_order) AS DECIMAL(22,2)) AS total_profit,
    CAST(sum(order_quantity) AS BIGINT) AS total_units_sold
  FROM lines WHERE year IS NOT NULL GROUP BY year
), a AS (SELECT y.*, oy.otif_rate FROM y JOIN oy ON y.year = oy.year)
SELECT a.year,
  CASE WHEN COALESCE(p.avg_discount, 0) = 0 THEN 0 ELSE (a.avg_discount - p.avg_discount) / p.avg_discount END AS avg_discount_yoy,
  CASE WHEN COALESCE(p.avg_revenue_per_unit, 0) = 0 THEN 0 ELSE (a.avg_revenue_per_unit - p.avg_revenue_per_unit) / p.avg_revenue_per_unit END AS avg_revenue_per_unit_yoy,
  CASE WHEN COALESCE(p.avg_shipping_delay, 0) = 0 THEN 0 ELSE (a.avg_shipping_delay - p.avg_shipping_delay) / p.avg_shipping_delay END AS avg_shipping_delay_yoy,
  CASE WHEN COALESCE(p.late_delivery_rate, 0) = 0 THEN 0 ELSE (a.late_delivery_rate - p.late_delivery_rate) / p.late_delivery_rate END AS late_rate_yoy,
  CASE WHEN COALESCE(p.on_time_rate, 0) = 0 THEN 0 ELSE (a.on_time_rate - p.on_time_rate) / p.on_time_rate END AS on_time_rate_yoy,
  CASE WHEN COALESCE(p.otif_rate, 0) = 0 THEN 0 ELSE (a.otif_rate - p.otif_rate) / p.otif_rate END AS otif_rate_yoy,
  CASE WHEN COALESCE(p.profit_margin, 0) = 0 THEN 0 ELSE (a.profit_margin - p.profit_margin) / p.profit_margin END AS profit_margin_yoy,
  CASE WHEN COALESCE(p.return_rate, 0) = 0 THEN 0 ELSE (a.return_rate - p.return_rate) / p.return_rate END AS return_rate_yoy,
  CASE WHEN COALESCE(CAST(p.total_profit AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(a.total_profit - p.total_profit AS DOUBLE) / CAST(p.total_profit AS DOUBLE) END AS total_profit_yoy,
  CASE WHEN COALESCE(CAST(p.total_units_sold AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(a.total_units_sold - p.total_units_sold AS DOUBLE) / CAST(p.total_units_sold AS DOUBLE) END AS units_yoy
FROM a LEFT JOIN a p ON p.year = a.year - 1
