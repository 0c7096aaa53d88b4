-- over: ranked rows
batches AS (
  SELECT batch_id AS batch, count(*) AS received_rows FROM order_line_batches GROUP BY ALL
),
after AS (
  SELECT b.batch, r.line, min(r.preference) AS now, min(r.preference) FILTER (WHERE r.received_at IS NULL OR r.batch_id < b.batch) AS before,
    bool_or(r.received_at IS NOT NULL AND r.batch_id = b.batch) AS delivered
  FROM batches b JOIN ranked r ON r.received_at IS NULL OR r.batch_id <= b.batch
  GROUP BY ALL
),
amounts AS (
  SELECT preference, feed_values,
    try_strptime(NULLIF(regexp_extract("order_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') IS NOT NULL
      AND try_strptime(NULLIF(regexp_extract("shipping_date", '^(\d{1,2}/\d{1,2}/\d{4})', 1), ''), '%m/%d/%Y') IS NOT NULL AS dated,
    CASE WHEN regexp_full_match("Order_Item_Total", '-?\d+(\.\d+)?') THEN TRY_CAST("Order_Item_Total" AS DECIMAL(12,2)) END AS net_sales
  FROM ranked
)
SELECT a.batch AS batch_id, any_value(b.received_rows) AS received_rows,
  count(*) FILTER (WHERE a.delivered AND a.before IS NULL) AS new_lines,
  count(*) FILTER (WHERE a.delivered AND o.feed_values IS DISTINCT FROM n.feed_values AND a.before IS NOT NULL) AS changed_lines,
  count(*) FILTER (WHERE a.delivered AND o.feed_values IS NOT DISTINCT FROM n.feed_values AND a.before IS NOT NULL) AS unchanged_lines,
  count(*) FILTER (WHERE n.dated) AS fact_rows,
  CAST(COALESCE(sum(n.net_sales) FILTER (WHERE n.dated), 0) AS DECIMAL(22,2)) AS fact_net_sales
FROM after a JOIN batches b ON b.batch = a.batch JOIN amounts n ON n.preference = a.now LEFT JOIN amounts o ON o.preference = a.before
GROUP BY a.batch
