, g AS (
  SELECT country, count(DISTINCT invoice_no) AS o, count(DISTINCT customer_id) AS c,
    sum(total_amount) AS rev, CAST(sum(total_amount) * 100 AS HUGEINT) AS rc, count(*) AS n,
    sum(quantity) AS items, min(invoice_date) AS f, max(invoice_date) AS l
  FROM sales GROUP BY country
),
g2 AS (SELECT *, (SELECT CAST(sum(rc) AS HUGEINT) FROM g) AS tc FROM g)
SELECT country, CAST(o AS BIGINT) AS total_orders, CAST(c AS BIGINT) AS unique_customers,
  CAST(rev AS DECIMAL(18,2)) AS total_revenue, CAST(rev AS DOUBLE) / n AS average_order_value,
  CAST(items AS BIGINT) AS total_items_sold, f AS first_order_date, l AS last_order_date,
  CAST(CASE WHEN (tc) <> 0 THEN CAST((CASE WHEN (rc * 10000) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (tc) < 0 THEN -1 ELSE 1 END) * ((2 * abs(rc * 10000) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS revenue_percentage,
  CAST(CASE WHEN (n) <> 0 THEN CAST((CASE WHEN (rc) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (n) < 0 THEN -1 ELSE 1 END) * ((2 * abs(rc) + abs(n)) // (2 * abs(n))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_transaction_value,
  CAST(n AS BIGINT) AS total_transactions
FROM g2
ORDER BY total_revenue DESC, country
