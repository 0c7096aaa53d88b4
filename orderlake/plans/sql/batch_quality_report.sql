WITH d AS (
  SELECT batch_id, source_file, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM order_line_batches) GROUP BY ALL
), b AS (
  SELECT batch_id, source_file, count(*) AS rows, count(DISTINCT "Order_Item_Id") AS distinct_item_ids,
    count(*) FILTER (WHERE "Order_Item_Id" IS NULL) AS missing_item_id,
    count(*) FILTER (WHERE CAST(try_strptime(NULLIF(regexp_extract("order_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') AS DATE) IS NULL
      OR CAST(try_strptime(NULLIF(regexp_extract("shipping_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') AS DATE) IS NULL) AS unusable_dates,
    min(received_at) AS first_received, max(received_at) AS last_received
  FROM order_line_batches GROUP BY ALL
)
SELECT b.batch_id, b.source_file, b.rows, b.distinct_item_ids, b.rows - d.distinct_rows AS repeated_rows, b.missing_item_id,
  b.unusable_dates, b.first_received, b.last_received
FROM b JOIN d ON b.batch_id = d.batch_id AND b.source_file = d.source_file
