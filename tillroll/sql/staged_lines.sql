SELECT file_name, CAST(line_no AS BIGINT) AS row_number_in_file, invoice_no, stock_code, description,
  q AS quantity, ts AS invoice_date, up AS unit_price, cust AS customer_id, country,
  CAST(NULL AS TIMESTAMP) AS load_timestamp,
  'CSV_BATCH_' || CAST((line_no - 1) // 10000 + 1 AS VARCHAR) AS data_source,
  cust IS NULL AS has_missing_customer_id, q < 0 AS is_return, amt AS total_amount
FROM classified
WHERE error_type IS NULL
