-- over: layers, lines
, o AS (
  SELECT year, order_region, order_id,
    bool_or(COALESCE(shipping_delay_days > 0, FALSE)) AS late, bool_or(is_return_or_cancellation) AS flag
  FROM lines WHERE year IS NOT NULL AND order_region IS NOT NULL GROUP BY ALL
), r AS (
  SELECT year, order_region, CAST(count(*) FILTER (WHERE NOT late AND NOT flag) AS DOUBLE) / count(*) AS otif_rate FROM o GROUP BY ALL
)
SELECT year, min(otif_rate) AS weakest_region_otif, arg_min(order_region, (otif_rate, order_region)) AS weakest_region_name
FROM r GROUP BY year
