-- over: layers
, pp AS (
  SELECT product_id, min(product_price) AS min_price FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT s.product_id, count(DISTINCT s.product_price) AS n_prices, min(s.product_price) AS min_price,
  max(s.product_price) AS max_price, count(*) AS lines,
  count(*) FILTER (WHERE s.product_price = pp.min_price) AS lines_at_min
FROM silver s JOIN pp ON s.product_id = pp.product_id
GROUP BY s.product_id HAVING count(DISTINCT s.product_price) > 1
