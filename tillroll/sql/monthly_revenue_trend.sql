, g AS (
  SELECT CAST(date_trunc('month', invoice_date) AS TIMESTAMP) AS month, country,
    count(DISTINCT invoice_no) AS o, count(DISTINCT customer_id) AS c, sum(total_amount) AS rev,
    count(*) AS n, sum(quantity) AS items
  FROM sales GROUP BY 1, 2
),
w AS (SELECT *, lag(rev) OVER (PARTITION BY country ORDER BY month) AS prev FROM g),
x AS (SELECT *, CAST((rev - prev) * 1000000 AS HUGEINT) AS gn, CAST(prev * 100 AS HUGEINT) AS gd FROM w)
SELECT month, country, CAST(o AS BIGINT) AS orders, CAST(c AS BIGINT) AS customers,
  CAST(rev AS DECIMAL(18,2)) AS revenue, CAST(rev AS DOUBLE) / n AS avg_order_value,
  CAST(items AS BIGINT) AS items_sold, CAST(prev AS DECIMAL(18,2)) AS prev_month_revenue,
  CAST(CASE WHEN (gd) <> 0 THEN CAST((CASE WHEN (gn) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (gd) < 0 THEN -1 ELSE 1 END) * ((2 * abs(gn) + abs(gd)) // (2 * abs(gd))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS revenue_growth_pct
FROM x
ORDER BY month DESC, revenue DESC, country
