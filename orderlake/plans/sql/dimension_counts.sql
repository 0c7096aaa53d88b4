-- over: layers
SELECT
  (SELECT count(DISTINCT order_country) + max(CASE WHEN order_country IS NULL THEN 1 ELSE 0 END) FROM dim_geography) AS total_countries,
  (SELECT count(DISTINCT market) + max(CASE WHEN market IS NULL THEN 1 ELSE 0 END) FROM dim_geography) AS total_markets,
  (SELECT count(DISTINCT department_id) + max(CASE WHEN department_id IS NULL THEN 1 ELSE 0 END) FROM dim_product) AS total_departments,
  (SELECT count(DISTINCT category_id) + max(CASE WHEN category_id IS NULL THEN 1 ELSE 0 END) FROM dim_product) AS active_categories
