SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue,
  CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
  coalesce(CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(*), 0), 0.0) AS avg_order_value,
  CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
  'All time' AS period
FROM tx
