WITH d AS (SELECT file_name, landed_at FROM invoice_lines ORDER BY landed_at DESC, file_name DESC LIMIT 1),
this AS (SELECT l.* FROM invoice_lines l JOIN d ON l.file_name = d.file_name AND l.landed_at = d.landed_at),
earlier AS (SELECT l.file_name, l.line_no FROM invoice_lines l JOIN d ON l.file_name = d.file_name AND l.landed_at < d.landed_at)
SELECT DISTINCT file_name, CAST(line_no AS BIGINT) AS line_no, landed_at, invoice_no, stock_code
FROM this
WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE e.file_name = this.file_name AND e.line_no = this.line_no)
