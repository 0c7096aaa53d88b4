-- over: layers
, d AS (SELECT DISTINCT customer_id, order_date FROM silver WHERE customer_id IS NOT NULL),
c AS (
  SELECT customer_id, min(order_date) AS first_day FROM d GROUP BY customer_id
), r AS (
  SELECT c.customer_id, date_trunc('month', c.first_day)::DATE AS cohort_month,
    bool_or(d.order_date > c.first_day AND d.order_date <= c.first_day + INTERVAL 90 DAY) AS rep
  FROM c JOIN d ON c.customer_id = d.customer_id GROUP BY ALL
)
SELECT cohort_month, count(*) AS customers, count(*) FILTER (WHERE rep) AS repeat_customers,
  CASE WHEN COALESCE(CAST(count(*) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(count(*) FILTER (WHERE rep) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS repeat_rate
FROM r GROUP BY cohort_month
