-- over: layers, lines
, s AS (
  SELECT customer_segment, count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS total_customers,
    CAST(sum(net_sales) AS DECIMAL(22,2)) AS total_sales,
    CASE WHEN COALESCE(CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE is_late_delivery AND NOT is_return_or_cancellation) AS DOUBLE) / CAST(count(*) FILTER (WHERE NOT is_return_or_cancellation) AS DOUBLE) END AS late_delivery_rate
  FROM lines GROUP BY ALL
)
SELECT customer_segment, total_customers,
  CASE WHEN COALESCE(CAST((SELECT count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) FROM lines) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(total_customers AS DOUBLE) / CAST((SELECT count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) FROM lines) AS DOUBLE) END AS segment_share,
  total_sales, late_delivery_rate
FROM s
