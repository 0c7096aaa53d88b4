-- over: layers, lines
, v AS (
  SELECT shipping_mode AS mode, full_date >= DATE '2017-07-01' AS later, order_id, shipping_delay_days AS delay, profit_per_order AS profit, net_sales AS sales,
    COALESCE(shipping_delay_days > 0, FALSE) OR is_return_or_cancellation AS failed
  FROM lines WHERE full_date >= DATE '2017-07-01' - 90 AND full_date < DATE '2017-07-01' + 90
), modes AS (
  SELECT DISTINCT mode FROM v
), own AS (
  SELECT mode, later, count(*) AS orders, avg(CAST(NOT failed AS INT)) AS rate
  FROM (SELECT mode, later, order_id, bool_or(failed) AS failed FROM v GROUP BY ALL) GROUP BY ALL
), rest AS (
  SELECT mode, later, avg(CAST(NOT failed AS INT)) AS rate
  FROM (SELECT m.mode, later, order_id, bool_or(failed) AS failed FROM modes m JOIN v ON v.mode IS DISTINCT FROM m.mode GROUP BY ALL) GROUP BY ALL
), f AS (
  SELECT mode, later, avg(delay) AS avg_delay,
    CASE WHEN COALESCE(sum(sales), 0) = 0 THEN 0 ELSE CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS profit_margin
  FROM v GROUP BY ALL
)
SELECT b.mode AS shipping_mode, b.orders AS orders_before, a.orders AS orders_after, b.rate AS otif_rate_before, a.rate AS otif_rate_after,
  fb.avg_delay AS avg_delay_before, fa.avg_delay AS avg_delay_after, fb.profit_margin AS profit_margin_before, fa.profit_margin AS profit_margin_after,
  CAST(round(a.rate - b.rate - (ra.rate - rb.rate), 4) AS DECIMAL(7,4)) AS otif_effect
FROM own b JOIN own a ON a.mode IS NOT DISTINCT FROM b.mode AND a.later AND NOT b.later
JOIN f fb ON fb.mode IS NOT DISTINCT FROM b.mode AND NOT fb.later JOIN f fa ON fa.mode IS NOT DISTINCT FROM b.mode AND fa.later
LEFT JOIN rest rb ON rb.mode IS NOT DISTINCT FROM b.mode AND NOT rb.later LEFT JOIN rest ra ON ra.mode IS NOT DISTINCT FROM b.mode AND ra.later
