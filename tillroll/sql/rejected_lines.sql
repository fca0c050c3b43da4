SELECT file_name, CAST(line_no AS BIGINT) AS line_no, landed_at, error_type,
  CASE error_type
    WHEN 'MISSING_INVOICE' THEN 'invoice number is empty'
    WHEN 'MISSING_STOCK_CODE' THEN 'stock code is empty'
    WHEN 'INVOICE_TOO_LONG' THEN 'invoice number longer than 50 characters'
    WHEN 'STOCK_CODE_TOO_LONG' THEN 'stock code longer than 50 characters'
    WHEN 'BAD_DATE' THEN 'invoice date is not a valid yyyy-MM-dd HH:mm:ss'
    WHEN 'BAD_QUANTITY' THEN 'quantity is not an integer'
    WHEN 'ZERO_QUANTITY' THEN 'quantity is 0'
    WHEN 'BAD_PRICE' THEN 'unit price is not a storable decimal'
    WHEN 'MISSING_COUNTRY' THEN 'country is empty'
    WHEN 'COUNTRY_TOO_LONG' THEN 'country longer than 100 characters'
    WHEN 'DESCRIPTION_TOO_LONG' THEN 'description longer than 500 characters'
  END AS error_message,
  json_object('invoice_no', invoice_no, 'stock_code', stock_code, 'description', description,
    'quantity', quantity, 'invoice_date', invoice_date, 'unit_price', unit_price,
    'customer_id', customer_id, 'country', country) AS raw_data_json,
  false AS resolved
FROM classified
WHERE error_type IS NOT NULL
