-- over: layers, lines
, o AS (
  SELECT year, month_num, order_id,
    bool_or(COALESCE(shipping_delay_days > 0, FALSE)) AS late, bool_or(is_return_or_cancellation) AS flag
  FROM lines GROUP BY ALL
), m AS (
  SELECT year, month_num, count(*) AS total_orders, count(*) FILTER (WHERE NOT late AND NOT flag) AS otif_orders
  FROM o WHERE year IS NOT NULL GROUP BY ALL
)
SELECT year, month_num, total_orders, otif_orders, CAST(otif_orders AS DOUBLE) / total_orders AS otif_rate,
  0.85::DOUBLE AS target, CAST(otif_orders AS DOUBLE) / total_orders - 0.85::DOUBLE AS gap
FROM m
