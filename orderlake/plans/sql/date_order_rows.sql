WITH p AS (
  SELECT "order_date", "shipping_date",
    CASE WHEN regexp_full_match("order_date", '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
      THEN CAST(try_strptime("order_date", '%m/%d/%Y %H:%M') AS DATE) END AS od,
    CASE WHEN regexp_full_match("shipping_date", '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
      THEN CAST(try_strptime("shipping_date", '%m/%d/%Y %H:%M') AS DATE) END AS sd
  FROM order_lines_raw
)
SELECT "order_date", "shipping_date", count(*) AS row_count
FROM p WHERE od IS NOT NULL AND sd IS NOT NULL AND sd >= od GROUP BY ALL
