, ctx AS (
  SELECT event_id, event_type, status,
    CASE WHEN json_valid(execution_context) THEN json_extract_string(execution_context, '$.file_name') END AS f,
    CASE WHEN json_valid(execution_context) THEN TRY_CAST(json_extract(execution_context, '$.batch_number') AS BIGINT) END AS bn,
    CASE WHEN json_valid(execution_context) THEN TRY_CAST(json_extract(execution_context, '$.start_row') AS BIGINT) END AS sr,
    CASE WHEN json_valid(execution_context) THEN TRY_CAST(json_extract(execution_context, '$.end_row') AS BIGINT) END AS er
  FROM run_events
),
sizes AS (SELECT f AS file_name, max(er - sr + 1) AS batch_size FROM ctx WHERE f IS NOT NULL AND er - sr + 1 IS NOT NULL GROUP BY f),
done AS (SELECT DISTINCT f AS file_name, bn AS batch_number FROM ctx WHERE event_type = 'END' AND status = 'COMPLETED' AND f IS NOT NULL AND bn IS NOT NULL),
files AS (SELECT file_name, max(line_no) AS source_rows FROM invoice_lines GROUP BY file_name),
sized AS (SELECT files.*, coalesce(sizes.batch_size, 10000) AS batch_size FROM files LEFT JOIN sizes USING (file_name)),
cand AS (SELECT file_name, 1 AS batch_number FROM files UNION SELECT file_name, batch_number + 1 FROM done),
nxt AS (
  SELECT c.file_name, min(c.batch_number) AS batch_number FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.file_name = c.file_name AND d.batch_number = c.batch_number)
  GROUP BY c.file_name
),
todo AS (
  SELECT s.file_name, n.batch_number, s.batch_size, s.source_rows,
    (n.batch_number - 1) * s.batch_size + 1 AS start_row, n.batch_number * s.batch_size AS plan_end
  FROM sized s JOIN nxt n USING (file_name)
  WHERE (n.batch_number - 1) * s.batch_size < s.source_rows
)
SELECT t.file_name, CAST(t.batch_number AS BIGINT) AS batch_number, CAST(t.start_row AS BIGINT) AS start_row,
  CAST(least(t.plan_end, t.source_rows) AS BIGINT) AS end_row, 'COMPLETED' AS status,
  CAST(count(c.line_no) AS BIGINT) AS rows_processed,
  CAST(count(c.line_no) FILTER (WHERE c.error_type IS NOT NULL) AS BIGINT) AS rows_rejected,
  CAST(count(c.line_no) FILTER (WHERE c.error_type IS NULL) AS BIGINT) AS rows_inserted
FROM todo t LEFT JOIN classified c ON c.file_name = t.file_name AND c.line_no BETWEEN t.start_row AND t.plan_end
GROUP BY t.file_name, t.batch_number, t.start_row, t.plan_end, t.source_rows
