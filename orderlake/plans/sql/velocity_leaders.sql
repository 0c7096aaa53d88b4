-- over: layers, lines
, v AS (
  SELECT year, category_name,
    CASE WHEN COALESCE(CAST(count(DISTINCT order_date_key) AS DOUBLE), 0) = 0 THEN 0 ELSE CAST(sum(order_quantity) AS DOUBLE) / CAST(count(DISTINCT order_date_key) AS DOUBLE) END AS velocity
  FROM lines WHERE NOT is_return_or_cancellation AND year IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL
), r AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY velocity DESC) AS rk FROM v),
g AS (
  SELECT year, sum(velocity) FILTER (WHERE rk <= 5) / count(*) FILTER (WHERE rk <= 5) AS top, min(velocity) AS low FROM r GROUP BY year
)
SELECT g.year,
  CAST(round(CAST(g.top AS DECIMAL(38,12)), 2) AS VARCHAR) || ' Units/Day' AS top_five_avg_velocity,
  CAST(round(CAST(g.low AS DECIMAL(38,12)), 2) AS VARCHAR) || ' Units/Day' AS slowest_velocity,
  (SELECT max(category_name) FROM v WHERE v.year = g.year AND v.velocity = g.low) AS slowest_category_name
FROM g
