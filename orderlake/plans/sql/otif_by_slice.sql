-- over: layers, lines
, o AS (
  SELECT year, month_num, category_name, order_id,
    bool_or(COALESCE(shipping_delay_days > 0, FALSE)) AS late, bool_or(is_return_or_cancellation) AS flag
  FROM lines GROUP BY ALL
)
SELECT year, month_num, category_name, count(*) AS total_orders,
  count(*) FILTER (WHERE NOT late AND NOT flag) AS otif_orders,
  CAST(count(*) FILTER (WHERE NOT late AND NOT flag) AS DOUBLE) / count(*) AS otif_rate
FROM o GROUP BY ALL
