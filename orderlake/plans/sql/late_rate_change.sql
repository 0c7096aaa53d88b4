-- over: layers
, v AS (
  SELECT year(order_date) AS y, month(order_date) AS m, shipping_mode AS mode, is_late_delivery AS late FROM silver WHERE NOT is_return_or_cancellation
), t AS (
  SELECT y, m, count(*) AS n, count(*) FILTER (WHERE late) / count(*) AS r FROM v GROUP BY ALL
), k AS (
  SELECT DISTINCT t.y, t.m, v.mode, t.n, t.r, p.n AS n_py, p.r AS r_py
  FROM t JOIN t p ON p.y = t.y - 1 AND p.m = t.m JOIN v ON v.m = t.m AND v.y IN (t.y, t.y - 1)
), c AS (
  SELECT k.*, (SELECT count(*) FROM v WHERE v.y = k.y AND v.m = k.m AND v.mode IS NOT DISTINCT FROM k.mode) AS a,
    (SELECT count(*) FROM v WHERE v.y = k.y - 1 AND v.m = k.m AND v.mode IS NOT DISTINCT FROM k.mode) AS b,
    (SELECT avg(CAST(late AS INT)) FROM v WHERE v.y = k.y AND v.m = k.m AND v.mode IS NOT DISTINCT FROM k.mode) AS late_rate,
    (SELECT avg(CAST(late AS INT)) FROM v WHERE v.y = k.y - 1 AND v.m = k.m AND v.mode IS NOT DISTINCT FROM k.mode) AS late_rate_py
  FROM k
)
SELECT y AS year, m AS month_num, mode AS shipping_mode, a / n AS line_share, b / n_py AS line_share_py, late_rate, late_rate_py,
  CAST(round((a / n - b / n_py) * (COALESCE(late_rate, late_rate_py) + COALESCE(late_rate_py, late_rate) - r - r_py) / 2, 6) AS DECIMAL(7,6)) AS mix_effect,
  CAST(round((a / n + b / n_py) / 2 * (COALESCE(late_rate, late_rate_py) - COALESCE(late_rate_py, late_rate)), 6) AS DECIMAL(7,6)) AS rate_effect
FROM c
