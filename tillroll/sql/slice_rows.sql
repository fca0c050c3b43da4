, numbered AS (
  SELECT *, CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS position FROM first_lines
)
SELECT file_name, CAST(line_no AS BIGINT) AS line_no, position, invoice_no, stock_code, description, quantity,
  invoice_date, unit_price, customer_id, country
FROM numbered
WHERE position BETWEEN 1 AND 10000
