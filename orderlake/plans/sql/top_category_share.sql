-- over: layers, lines
, c AS (SELECT year, category_name, sum(net_sales) AS s FROM lines WHERE product_key IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
b AS (SELECT year, arg_max(category_name, (s, category_name)) AS top_category_name, max(s) AS s FROM c GROUP BY year)
SELECT year, top_category_name,
  CASE WHEN COALESCE(CAST((SELECT sum(net_sales) FROM fact) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(s AS DOUBLE) / CAST((SELECT sum(net_sales) FROM fact) AS DOUBLE) END AS top_category_share
FROM b
