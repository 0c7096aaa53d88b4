-- over: layers
, v AS (
  SELECT * FROM silver WHERE NOT is_return_or_cancellation AND days_shipping_actual IS NOT NULL
), g AS (
  SELECT shipping_mode, order_region, count(*) AS n, max(days_shipping_scheduled) AS promised, count(*) FILTER (WHERE NOT is_late_delivery) AS on_time
  FROM v GROUP BY ALL
), s AS (
  SELECT g.shipping_mode, g.order_region, d.day, (SELECT count(*) FROM v WHERE v.days_shipping_actual <= d.day
    AND v.shipping_mode IS NOT DISTINCT FROM g.shipping_mode AND v.order_region IS NOT DISTINCT FROM g.order_region) AS within
  FROM g, (SELECT DISTINCT days_shipping_actual AS day FROM v) d
)
SELECT g.shipping_mode, g.order_region, g.n AS total_order_items, g.promised AS promised_days, g.on_time / g.n AS on_time_share,
  f.day AS proposed_days, f.within / g.n AS proposed_share
FROM g JOIN (
  SELECT s.*, row_number() OVER (PARTITION BY s.shipping_mode, s.order_region ORDER BY s.day) AS place
  FROM s JOIN g ON s.shipping_mode IS NOT DISTINCT FROM g.shipping_mode AND s.order_region IS NOT DISTINCT FROM g.order_region
  WHERE 100 * s.within >= 85 * g.n
) f ON f.place = 1 AND f.shipping_mode IS NOT DISTINCT FROM g.shipping_mode AND f.order_region IS NOT DISTINCT FROM g.order_region
