-- over: layers, lines
, s AS (
  SELECT year, customer_segment,
    count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS total_customers
  FROM lines WHERE year IS NOT NULL GROUP BY ALL
), y AS (
  SELECT year, count(DISTINCT customer_key) + max(CASE WHEN customer_key IS NULL THEN 1 ELSE 0 END) AS yc
  FROM lines WHERE year IS NOT NULL GROUP BY ALL
), j AS (
  SELECT s.year, s.customer_segment, s.total_customers,
    CASE WHEN COALESCE(CAST(y.yc AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(s.total_customers AS DOUBLE) / CAST(y.yc AS DOUBLE) END AS segment_share
  FROM s JOIN y ON s.year = y.year
)
SELECT *, max(segment_share) OVER (PARTITION BY year) AS top_segment_share,
  first_value(customer_segment) OVER (PARTITION BY year ORDER BY segment_share DESC, customer_segment DESC NULLS LAST) AS top_segment_name
FROM j
