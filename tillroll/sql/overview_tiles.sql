, m AS (
  SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS total_revenue,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
    coalesce(CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(*), 0), 0.0) AS avg_order_value,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
    CAST(coalesce(sum(total_amount), 0) * 100 AS HUGEINT) AS rc, count(*) AS n
  FROM tx
),
m2 AS (SELECT *, CAST(CASE WHEN (n) <> 0 THEN CAST((CASE WHEN (rc) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (n) < 0 THEN -1 ELSE 1 END) * ((2 * abs(rc) + abs(n)) // (2 * abs(n))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(18,2)) AS avg2 FROM m)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM tx) AS staging_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM tx) AS total_transactions,
  (SELECT CAST(count(*) AS BIGINT) FROM products) AS total_products,
  (SELECT CAST(count(*) AS BIGINT) FROM customers) AS total_customers,
  (SELECT CAST(count(*) AS BIGINT) FROM countries) AS total_countries,
  total_revenue, total_orders, avg_order_value, unique_customers,
  (CASE WHEN total_revenue < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', CAST(abs(total_revenue) AS DOUBLE))) AS total_revenue_text,
  (CASE WHEN avg2 < 0 THEN '-' ELSE '' END || '$' || format('{:,.2f}', CAST(abs(coalesce(avg2, 0)) AS DOUBLE))) AS avg_order_value_text
FROM m2
