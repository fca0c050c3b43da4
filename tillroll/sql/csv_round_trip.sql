SELECT file_name, CAST(line_no AS BIGINT) AS line_no,
  NULLIF(invoice_no, '') AS invoice_no, NULLIF(stock_code, '') AS stock_code, NULLIF(description, '') AS description,
  NULLIF(quantity, '') AS quantity, NULLIF(invoice_date, '') AS invoice_date, NULLIF(unit_price, '') AS unit_price,
  NULLIF(customer_id, '') AS customer_id, NULLIF(country, '') AS country
FROM first_lines
