, g AS (
  SELECT CAST(invoice_date AS DATE) AS sale_date, count(DISTINCT invoice_no) AS o,
    count(DISTINCT customer_id) AS c, count(*) AS n, sum(total_amount) AS rev, sum(quantity) AS items
  FROM sales GROUP BY 1
),
w AS (
  SELECT *, sum(rev) OVER (ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
    lag(rev) OVER (ORDER BY sale_date) AS prev
  FROM g
),
x AS (SELECT *, CAST((rev - prev) * 1000000 AS HUGEINT) AS gn, CAST(prev * 100 AS HUGEINT) AS gd FROM w)
SELECT sale_date, strftime(sale_date, '%a') AS day_of_week, CAST(o AS BIGINT) AS total_orders,
  CAST(c AS BIGINT) AS unique_customers, CAST(n AS BIGINT) AS total_transactions,
  CAST(rev AS DECIMAL(18,2)) AS total_revenue, CAST(rev AS DOUBLE) / n AS avg_transaction_value,
  CAST(items AS BIGINT) AS total_items_sold, CAST(cum AS DECIMAL(18,2)) AS cumulative_revenue,
  CAST(prev AS DECIMAL(18,2)) AS prev_day_revenue,
  CAST(CASE WHEN (gd) <> 0 THEN CAST((CASE WHEN (gn) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (gd) < 0 THEN -1 ELSE 1 END) * ((2 * abs(gn) + abs(gd)) // (2 * abs(gd))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS daily_growth_pct
FROM x
ORDER BY sale_date DESC
