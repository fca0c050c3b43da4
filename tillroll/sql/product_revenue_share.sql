, top AS (
  SELECT stock_code, description, total_revenue, CAST(total_revenue * 100 AS HUGEINT) AS rc
  FROM products ORDER BY total_revenue DESC, stock_code LIMIT 10
),
shares AS (SELECT *, (SELECT CAST(sum(rc) AS HUGEINT) FROM top) AS tc FROM top)
SELECT stock_code, description, total_revenue, CAST(CASE WHEN (tc) <> 0 THEN CAST((CASE WHEN (rc * 10000) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (tc) < 0 THEN -1 ELSE 1 END) * ((2 * abs(rc * 10000) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS revenue_share
FROM shares
