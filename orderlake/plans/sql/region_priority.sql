-- over: layers, lines
, r AS (
  SELECT order_region,
    CASE WHEN COALESCE(CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS late_delivery_rate,
    count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS total_orders
  FROM lines GROUP BY ALL
)
SELECT *, late_delivery_rate * total_orders AS priority_score,
  CAST(rank() OVER (ORDER BY late_delivery_rate * total_orders DESC) AS INTEGER) AS priority_rank
FROM r
