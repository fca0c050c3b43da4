SELECT file_name, CAST(line_no AS BIGINT) AS line_no, invoice_no, stock_code, description,
  CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS quantity,
  ts AS invoice_date,
  CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(unit_price AS DECIMAL(18,6)) END AS unit_price,
  cust AS customer_id, country
FROM parsed
