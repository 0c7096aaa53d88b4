-- over: ranked rows
instants AS (
  SELECT DISTINCT line, received_at AS instant FROM ranked
),
current_rows AS (
  SELECT i.line, i.instant, min(r.preference) AS preference
  FROM instants i JOIN ranked r ON r.line IS NOT DISTINCT FROM i.line AND (r.received_at IS NULL OR r.received_at <= i.instant)
  GROUP BY ALL
),
states AS (
  SELECT r.*, c.instant, row_number() OVER w AS nth, lag(r.feed_values) OVER w AS values_before
  FROM current_rows c JOIN ranked r USING (preference)
  WINDOW w AS (PARTITION BY c.line ORDER BY c.instant NULLS FIRST)
)
SELECT * EXCLUDE (line, feed_values, preference, instant, nth, values_before, batch_id, received_at, source_file),
  CAST(row_number() OVER w AS INTEGER) AS version_no, instant AS valid_from, lead(instant) OVER w AS valid_to, batch_id, source_file
FROM states WHERE nth = 1 OR feed_values IS DISTINCT FROM values_before
WINDOW w AS (PARTITION BY line ORDER BY instant NULLS FIRST)
