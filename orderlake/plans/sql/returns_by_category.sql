-- over: layers, lines
SELECT year, month_num, category_name, count(*) AS total_order_items,
  count(*) FILTER (WHERE is_return_or_cancellation) AS return_count,
  CAST(count(*) FILTER (WHERE is_return_or_cancellation) AS DOUBLE) / count(*) AS return_rate
FROM lines GROUP BY ALL
