, staging AS (
  SELECT file_name, CAST(line_no AS BIGINT) AS row_number_in_file, invoice_no, stock_code, description,
    quantity, invoice_date, unit_price, customer_id, country
  FROM tx
),
long_values AS (
  SELECT 'staging' AS table_name, column_name, v FROM (
    SELECT CAST(invoice_no AS VARCHAR) AS invoice_no, CAST(stock_code AS VARCHAR) AS stock_code,
      CAST(customer_id AS VARCHAR) AS customer_id, CAST(description AS VARCHAR) AS description,
      CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price FROM staging
  ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (invoice_no, stock_code, customer_id, description, quantity, unit_price))
  UNION ALL
  SELECT 'transactions', column_name, v FROM (
    SELECT CAST(invoice_year AS VARCHAR) AS invoice_year, CAST(transaction_id AS VARCHAR) AS transaction_id,
      CAST(total_amount AS VARCHAR) AS total_amount FROM tx
  ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (invoice_year, transaction_id, total_amount))
  UNION ALL SELECT 'customers', 'customer_id', CAST(customer_id AS VARCHAR) FROM customers
  UNION ALL SELECT 'products', 'description', description FROM products
  UNION ALL SELECT 'countries', 'country', country FROM countries
),
totals AS (
  SELECT 'staging' AS table_name, count(*) AS n FROM staging
  UNION ALL SELECT 'transactions', count(*) FROM tx
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'customers', count(*) FROM customers
  UNION ALL SELECT 'countries', count(*) FROM countries
),
per_value AS (
  SELECT table_name, column_name, v, count(*) AS k FROM long_values WHERE v IS NOT NULL GROUP BY ALL
),
dups AS (
  SELECT coalesce(sum(k - 1), 0) AS extra FROM (
    SELECT count(*) AS k FROM staging
    GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country)
),
failed AS (
  SELECT q.check_id, t.n AS total,
    CASE q.check_type
      WHEN 'NOT_NULL' THEN (SELECT count(*) FROM long_values l WHERE l.table_name = q.table_name AND l.column_name = q.column_name AND l.v IS NULL)
      WHEN 'RANGE' THEN (SELECT count(*) FROM long_values l WHERE l.table_name = q.table_name AND l.column_name = q.column_name
        AND l.v IS NOT NULL AND ((q.min_value IS NOT NULL AND NOT isnan(q.min_value) AND CAST(l.v AS DOUBLE) < q.min_value)
          OR (q.max_value IS NOT NULL AND NOT isnan(q.max_value) AND CAST(l.v AS DOUBLE) > q.max_value)))
      WHEN 'UNIQUE' THEN (SELECT coalesce(sum(k - 1), 0) FROM per_value p WHERE p.table_name = q.table_name AND p.column_name = q.column_name)
      WHEN 'DUPLICATE' THEN (SELECT extra FROM dups)
    END AS bad
  FROM quality_checks q JOIN totals t ON q.table_name = t.table_name
),
rated AS (
  SELECT q.*, f.total, f.bad,
    CAST(CASE WHEN f.total = 0 THEN 100 ELSE CAST((CASE WHEN (CAST(f.total - f.bad AS HUGEINT) * 10000) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (CAST(f.total AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(f.total - f.bad AS HUGEINT) * 10000) + abs(CAST(f.total AS HUGEINT))) // (2 * abs(CAST(f.total AS HUGEINT)))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(5,2)) AS pass_rate
  FROM quality_checks q JOIN failed f ON q.check_id = f.check_id
)
SELECT check_id, table_name, column_name, check_type, check_name, CAST(total AS BIGINT) AS total_records,
  CAST(bad AS BIGINT) AS failed_records, pass_rate,
  CAST(warning_threshold AS DECIMAL(5,2)) AS warning_threshold, CAST(error_threshold AS DECIMAL(5,2)) AS error_threshold,
  CASE WHEN pass_rate < error_threshold THEN 'ERROR' WHEN pass_rate < warning_threshold THEN 'WARNING' ELSE 'PASS' END AS status
FROM rated
