-- over: layers, lines
, v AS (SELECT * FROM lines WHERE NOT is_return_or_cancellation),
r AS (
  SELECT order_region, shipping_mode, CAST(count(*) FILTER (WHERE is_late_delivery) AS DOUBLE) / count(*) AS rate
  FROM v GROUP BY ALL
)
SELECT a.order_region,
  max(r.rate) FILTER (WHERE r.shipping_mode = 'Standard Class') AS standard_class,
  max(r.rate) FILTER (WHERE r.shipping_mode = 'Second Class') AS second_class,
  max(r.rate) FILTER (WHERE r.shipping_mode = 'First Class') AS first_class,
  max(r.rate) FILTER (WHERE r.shipping_mode = 'Same Day') AS same_day,
  max(a.all_modes) AS all_modes
FROM (SELECT order_region, CAST(count(*) FILTER (WHERE is_late_delivery) AS DOUBLE) / count(*) AS all_modes FROM v GROUP BY ALL) a
LEFT JOIN r ON a.order_region IS NOT DISTINCT FROM r.order_region
GROUP BY a.order_region
