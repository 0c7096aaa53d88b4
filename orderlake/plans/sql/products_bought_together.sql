-- over: layers
, h AS (
  SELECT DISTINCT order_id, product_id FROM silver WHERE NOT is_return_or_cancellation AND order_id IS NOT NULL AND product_id IS NOT NULL
), o AS (
  SELECT product_id, count(*) AS n FROM h GROUP BY ALL
), p AS (
  SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS orders_together
  FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT p.*, a.n AS orders_a, b.n AS orders_b, orders_together * CAST((SELECT count(DISTINCT order_id) FROM h) AS DOUBLE) / (a.n * b.n) AS lift
FROM p JOIN o a ON a.product_id = product_id_a JOIN o b ON b.product_id = product_id_b
