SELECT * FROM (VALUES
  ('raw', 'staging', 'TABLE'), ('raw', 'load_errors', 'TABLE'), ('raw', 'file_log', 'TABLE'),
  ('processed', 'transactions', 'TABLE'), ('processed', 'products', 'TABLE'), ('processed', 'customers', 'TABLE'),
  ('processed', 'countries', 'TABLE'),
  ('analytics', 'sales_by_country', 'VIEW'), ('analytics', 'monthly_revenue_trend', 'VIEW'),
  ('analytics', 'top_products', 'VIEW'), ('analytics', 'customer_analysis', 'VIEW'),
  ('analytics', 'daily_sales_summary', 'VIEW'), ('analytics', 'returns_analysis', 'VIEW'),
  ('metadata', 'run_log', 'TABLE'), ('metadata', 'quality_metrics', 'TABLE'), ('metadata', 'catalog', 'TABLE')
) AS t(layer, object_name, object_type)
