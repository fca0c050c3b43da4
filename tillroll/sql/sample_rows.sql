WITH firsts AS (
  SELECT * FROM invoice_lines ORDER BY file_name, line_no, landed_at LIMIT 5
)
SELECT file_name, CAST(line_no AS VARCHAR) AS line_no, strftime(landed_at, '%Y-%m-%d %H:%M:%S') AS landed_at,
  invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
FROM firsts
