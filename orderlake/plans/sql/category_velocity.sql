-- over: layers, lines
SELECT year, month_num, category_name, CAST(sum(order_quantity) AS BIGINT) AS valid_units, count(DISTINCT order_date_key) AS active_days,
  CASE WHEN COALESCE(CAST(count(DISTINCT order_date_key) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(order_quantity) AS DOUBLE) / CAST(count(DISTINCT order_date_key) AS DOUBLE) END AS velocity
FROM lines WHERE NOT is_return_or_cancellation GROUP BY ALL
