-- All rows of the bulk export (batch 0) and of every delivery; of two rows of a line, the one with the smaller preference is current.
WITH
arrived AS (
  SELECT *, CAST(0 AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMPTZ) AS received_at, CAST(NULL AS VARCHAR) AS source_file FROM order_lines_raw
  UNION ALL BY NAME
  SELECT * FROM order_line_batches
),
ranked AS (
  SELECT *, "Order_Item_Id" AS line, row(*COLUMNS(* EXCLUDE (batch_id, received_at, source_file))) AS feed_values,
    row_number() OVER (ORDER BY batch_id DESC, received_at DESC NULLS LAST, "order_date" DESC NULLS FIRST,
      row(*COLUMNS(* EXCLUDE (batch_id, received_at, source_file))) ASC, source_file ASC) AS preference
  FROM arrived
),
