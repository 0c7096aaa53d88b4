-- over: layers
SELECT customer_id,
  count(DISTINCT (customer_fname, customer_lname, customer_segment, customer_city, customer_state, customer_country)) AS n_variants,
  count(*) AS n_lines,
  COALESCE(list_sort(list_distinct(list(customer_segment) FILTER (WHERE customer_segment IS NOT NULL))), []) AS segments
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT (customer_fname, customer_lname, customer_segment, customer_city, customer_state, customer_country)) > 1
