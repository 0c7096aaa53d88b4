WITH v AS (
  SELECT
    CASE WHEN regexp_full_match("Sales", '-?\d+(\.\d+)?') THEN TRY_CAST("Sales" AS DECIMAL(30,10)) END AS s,
    CASE WHEN regexp_full_match("Order_Item_Quantity", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Quantity" AS DECIMAL(30,10)) END AS q,
    CASE WHEN regexp_full_match("Order_Item_Product_Price", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Product_Price" AS DECIMAL(30,10)) END AS p
  FROM order_lines_raw
), a AS (
  SELECT min(s) AS min_sales, max(s) AS max_sales, CAST(sum(s) * 10000000000 AS HUGEINT) AS su, count(s) AS n,
    quantile_cont(CAST(s AS DOUBLE), 0.5) AS median_sale,
    min(q) AS min_qty, max(q) AS max_qty, min(p) AS min_price, max(p) AS max_price
  FROM v
)
SELECT TRY_CAST(min_sales AS DECIMAL(20,10)) AS min_sales, TRY_CAST(max_sales AS DECIMAL(20,10)) AS max_sales,
  CAST(sign(su) * ((200 * abs(su) + n * 10000000000) // (2 * n * 10000000000)) / 100 AS DECIMAL(20,2)) AS avg_sales,
  median_sale, TRY_CAST(min_qty AS DECIMAL(20,10)) AS min_qty, TRY_CAST(max_qty AS DECIMAL(20,10)) AS max_qty,
  TRY_CAST(min_price AS DECIMAL(20,10)) AS min_price, TRY_CAST(max_price AS DECIMAL(20,10)) AS max_price
FROM a
