-- over: layers, lines
, dp AS (
  SELECT d.year, d.month_num, d.month_name, g.market, g.order_region, m.shipping_mode,
    CAST((20000 * count(*) FILTER (WHERE f.is_late_delivery) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(12,2)) AS view_value
  FROM fact f
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_geography g ON f.geography_key = g.geography_key
  JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
  WHERE NOT f.is_return_or_cancellation GROUP BY ALL
), dp_m AS (
  SELECT d.year, d.month_num, d.month_name, l.market, l.order_region, l.shipping_mode,
    CAST((20000 * count(*) FILTER (WHERE l.is_late_delivery) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(12,2)) AS measure_value
  FROM lines l JOIN dim_date d ON l.order_date_key = d.date_key
  WHERE NOT l.is_return_or_cancellation AND l.geography_key IS NOT NULL AND l.shipping_mode_key IS NOT NULL GROUP BY ALL
), ol AS (
  SELECT f.order_id, d.year, d.month_num,
    bool_or(COALESCE(f.shipping_delay_days > 0, FALSE)) AS late, bool_or(f.is_return_or_cancellation) AS flag
  FROM fact f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY ALL
), ot AS (
  SELECT year, month_num,
    CAST((20000 * count(*) FILTER (WHERE NOT late AND NOT flag) + count(*)) // (2 * count(*)) / 100 AS DECIMAL(12,2)) AS v
  FROM ol GROUP BY ALL
), sc AS (
  SELECT d.year, d.month_num, m.shipping_mode, g.market,
    CAST(sum(f.profit_per_order) * 100 AS HUGEINT) AS pu, CAST(sum(f.net_sales) * 100 AS HUGEINT) AS su
  FROM fact f
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
  JOIN dim_geography g ON f.geography_key = g.geography_key
  WHERE NOT f.is_return_or_cancellation GROUP BY ALL
), sc_v AS (
  SELECT year, month_num, shipping_mode, market,
    CASE WHEN su <> 0 THEN CAST(sign(pu) * sign(su) * ((200 * abs(100 * pu) + abs(su)) // (2 * abs(su))) / 100 AS DECIMAL(12,2)) END AS v
  FROM sc
), sc_m AS (
  SELECT l.year, l.month_num, l.shipping_mode, l.market,
    CAST(sum(l.profit_per_order) * 100 AS HUGEINT) AS pu, CAST(sum(l.net_sales) * 100 AS HUGEINT) AS su
  FROM lines l
  WHERE NOT l.is_return_or_cancellation AND l.geography_key IS NOT NULL AND l.shipping_mode_key IS NOT NULL GROUP BY ALL
), sc_mv AS (
  SELECT year, month_num, shipping_mode, market,
    COALESCE(CASE WHEN su <> 0 THEN CAST(sign(pu) * sign(su) * ((200 * abs(100 * pu) + abs(su)) // (2 * abs(su))) / 100 AS DECIMAL(12,2)) END, 0) AS v
  FROM sc_m
), rp AS (
  SELECT g.market, g.order_region, g.order_country, c.customer_segment,
    sum(f.days_shipping_actual) AS ls, count(f.days_shipping_actual) AS ln
  FROM fact f
  JOIN dim_geography g ON f.geography_key = g.geography_key
  JOIN dim_customer c ON f.customer_key = c.customer_key
  WHERE NOT f.is_return_or_cancellation GROUP BY ALL
), rp_m AS (
  SELECT l.market, l.order_region, l.order_country, l.customer_segment,
    sum(l.days_shipping_actual) AS ls, count(l.days_shipping_actual) AS ln
  FROM lines l
  WHERE NOT l.is_return_or_cancellation AND l.geography_key IS NOT NULL AND l.customer_key IS NOT NULL GROUP BY ALL
), rec AS (
  SELECT 'late_rate' AS check_name,
    concat_ws('|', COALESCE(CAST(v.year AS VARCHAR), ''), COALESCE(CAST(v.month_num AS VARCHAR), ''), COALESCE(v.month_name, ''),
      COALESCE(v.market, ''), COALESCE(v.order_region, ''), COALESCE(v.shipping_mode, '')) AS cell,
    v.view_value, m.measure_value
  FROM dp v LEFT JOIN dp_m m ON v.year IS NOT DISTINCT FROM m.year AND v.month_num IS NOT DISTINCT FROM m.month_num
    AND v.month_name IS NOT DISTINCT FROM m.month_name AND v.market IS NOT DISTINCT FROM m.market
    AND v.order_region IS NOT DISTINCT FROM m.order_region AND v.shipping_mode IS NOT DISTINCT FROM m.shipping_mode
  UNION ALL
  SELECT 'otif', concat_ws('|', COALESCE(CAST(year AS VARCHAR), ''), COALESCE(CAST(month_num AS VARCHAR), '')), v, v FROM ot
  UNION ALL
  SELECT 'margin',
    concat_ws('|', COALESCE(CAST(v.year AS VARCHAR), ''), COALESCE(CAST(v.month_num AS VARCHAR), ''), COALESCE(v.shipping_mode, ''), COALESCE(v.market, '')),
    v.v, m.v
  FROM sc_v v LEFT JOIN sc_mv m ON v.year IS NOT DISTINCT FROM m.year AND v.month_num IS NOT DISTINCT FROM m.month_num
    AND v.shipping_mode IS NOT DISTINCT FROM m.shipping_mode AND v.market IS NOT DISTINCT FROM m.market
  UNION ALL
  SELECT 'lead_time',
    concat_ws('|', COALESCE(v.market, ''), COALESCE(v.order_region, ''), COALESCE(v.order_country, ''), COALESCE(v.customer_segment, '')),
    CASE WHEN v.ln > 0 THEN CAST(sign(v.ls) * ((200 * abs(v.ls) + v.ln) // (2 * v.ln)) / 100 AS DECIMAL(12,2)) END,
    CASE WHEN m.ln > 0 THEN CAST(sign(m.ls) * ((200 * abs(m.ls) + m.ln) // (2 * m.ln)) / 100 AS DECIMAL(12,2)) END
  FROM rp v LEFT JOIN rp_m m ON v.market IS NOT DISTINCT FROM m.market AND v.order_region IS NOT DISTINCT FROM m.order_region
    AND v.order_country IS NOT DISTINCT FROM m.order_country AND v.customer_segment IS NOT DISTINCT FROM m.customer_segment
)
SELECT check_name, cell, view_value, measure_value,
  COALESCE(view_value = measure_value OR (view_value IS NULL AND measure_value = 0), FALSE) AS agrees
FROM rec
