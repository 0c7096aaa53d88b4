-- over: layers, lines
SELECT ship_year AS year, ship_month AS month_num,
  count(*) FILTER (WHERE NOT is_return_or_cancellation) AS valid_lines,
  count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS late_order_items,
  CASE WHEN COALESCE(CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS late_delivery_rate
FROM lines GROUP BY ALL
