-- over: layers
, g AS (
  SELECT m.shipping_mode, min(f.days_shipping_scheduled) AS min_scheduled, max(f.days_shipping_scheduled) AS max_scheduled,
    sum(f.days_shipping_scheduled) AS ss, count(f.days_shipping_scheduled) AS sn,
    sum(f.days_shipping_actual) AS sa, count(f.days_shipping_actual) AS an
  FROM fact f JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
  WHERE NOT f.is_return_or_cancellation
  GROUP BY ALL
)
SELECT shipping_mode, min_scheduled, max_scheduled,
  CASE WHEN sn > 0 THEN CAST(sign(ss) * ((200 * abs(ss) + sn) // (2 * sn)) / 100 AS DECIMAL(10,2)) END AS avg_scheduled,
  CASE WHEN an > 0 THEN CAST(sign(sa) * ((200 * abs(sa) + an) // (2 * an)) / 100 AS DECIMAL(10,2)) END AS avg_actual
FROM g
