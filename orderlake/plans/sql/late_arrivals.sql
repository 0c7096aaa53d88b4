WITH b AS (
  SELECT batch_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day,
    CAST(try_strptime(NULLIF(regexp_extract("order_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') AS DATE) AS od
  FROM order_line_batches
)
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE od IS NOT NULL AND arrival_day - od > 30) AS late_rows,
  min(od) FILTER (WHERE od IS NOT NULL AND arrival_day - od > 30) AS oldest_order_date
FROM b GROUP BY batch_id
