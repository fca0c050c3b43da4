, counts(object_name, row_count, column_count) AS (
  SELECT 'STAGING', (SELECT count(*) FROM tx), 15
  UNION ALL SELECT 'LOAD_ERRORS', (SELECT count(*) FROM classified WHERE error_type IS NOT NULL), 7
  UNION ALL SELECT 'FILE_LOG', (SELECT count(*) FROM (SELECT DISTINCT file_name, landed_at FROM invoice_lines)), 6
  UNION ALL SELECT 'TRANSACTIONS', (SELECT count(*) FROM tx), 17
  UNION ALL SELECT 'PRODUCTS', (SELECT count(*) FROM products), 11
  UNION ALL SELECT 'CUSTOMERS', (SELECT count(*) FROM customers), 10
  UNION ALL SELECT 'COUNTRIES', (SELECT count(*) FROM countries), 8
  UNION ALL SELECT 'SALES_BY_COUNTRY', (SELECT count(DISTINCT country) FROM sales), 11
  UNION ALL SELECT 'MONTHLY_REVENUE_TREND', (SELECT count(*) FROM (SELECT DISTINCT date_trunc('month', invoice_date), country FROM sales)), 9
  UNION ALL SELECT 'TOP_PRODUCTS', (SELECT count(*) FROM products WHERE total_revenue > 0), 14
  UNION ALL SELECT 'CUSTOMER_ANALYSIS', (SELECT count(*) FROM customers WHERE total_orders > 0), 16
  UNION ALL SELECT 'DAILY_SALES_SUMMARY', (SELECT count(DISTINCT CAST(invoice_date AS DATE)) FROM sales), 11
  UNION ALL SELECT 'RETURNS_ANALYSIS', (SELECT count(*) FROM (SELECT DISTINCT country, stock_code FROM tx WHERE quantity < 0)), 10
  UNION ALL SELECT 'RUN_LOG', (SELECT count(DISTINCT execution_id) FROM run_events), 11
)
SELECT e.database_name, e.schema_name, e.object_name, e.object_type, e.description, e.business_purpose, e.data_owner,
  CAST(c.row_count AS BIGINT) AS row_count, CAST(c.column_count AS BIGINT) AS column_count
FROM catalog_entries e LEFT JOIN counts c ON upper(e.object_name) = c.object_name
