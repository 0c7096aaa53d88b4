-- over: layers
SELECT m.shipping_mode, f.days_shipping_scheduled, f.days_shipping_actual, count(*) AS row_count
FROM fact f JOIN dim_shipping_mode m ON f.shipping_mode_key = m.shipping_mode_key
WHERE NOT f.is_return_or_cancellation
GROUP BY ALL
