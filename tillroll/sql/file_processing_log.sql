, deliveries AS (
  SELECT file_name, landed_at, count(DISTINCT line_no) AS lines,
    rank() OVER (PARTITION BY file_name ORDER BY landed_at) AS nth
  FROM invoice_lines GROUP BY file_name, landed_at
),
outcome AS (
  SELECT file_name, landed_at, count(*) FILTER (WHERE error_type IS NULL) AS ok,
    count(*) FILTER (WHERE error_type IS NOT NULL) AS bad
  FROM classified GROUP BY file_name, landed_at
)
SELECT d.file_name, d.landed_at AS processing_start_time,
  CASE WHEN d.nth = 1 THEN 'COMPLETED' ELSE 'DUPLICATE' END AS status,
  CAST(d.lines AS BIGINT) AS total_rows_processed,
  CAST(CASE WHEN d.nth = 1 THEN coalesce(o.ok, 0) ELSE 0 END AS BIGINT) AS rows_loaded,
  CAST(CASE WHEN d.nth = 1 THEN coalesce(o.bad, 0) ELSE 0 END AS BIGINT) AS rows_rejected
FROM deliveries d LEFT JOIN outcome o ON d.file_name = o.file_name AND d.landed_at = o.landed_at
