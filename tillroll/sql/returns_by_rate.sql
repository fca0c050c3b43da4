, r AS (
  SELECT country, stock_code, count(*) AS n, sum(abs(quantity)) AS qty, sum(abs(total_amount)) AS val,
    count(DISTINCT customer_id) AS c, min(invoice_date) AS f, max(invoice_date) AS l
  FROM tx WHERE quantity < 0 GROUP BY country, stock_code
)
, sold AS (
  SELECT country, stock_code, sum(quantity) AS q FROM sales GROUP BY country, stock_code
)
SELECT r.country, r.stock_code, p.description, CAST(n AS BIGINT) AS return_transactions,
  CAST(qty AS BIGINT) AS total_returned_quantity, CAST(val AS DECIMAL(18,2)) AS total_return_value,
  CAST(val AS DOUBLE) / n AS avg_return_value, CAST(c AS BIGINT) AS customers_with_returns,
  CAST(f AS DATE) AS first_return_date, CAST(l AS DATE) AS last_return_date,
  CAST(CASE WHEN (CAST(s.q AS HUGEINT)) <> 0 THEN CAST((CASE WHEN (CAST(qty AS HUGEINT) * 10000) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (CAST(s.q AS HUGEINT)) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(qty AS HUGEINT) * 10000) + abs(CAST(s.q AS HUGEINT))) // (2 * abs(CAST(s.q AS HUGEINT)))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS return_rate
FROM r JOIN products p ON r.stock_code = p.stock_code
LEFT JOIN sold s ON r.country = s.country AND r.stock_code = s.stock_code
ORDER BY return_rate DESC NULLS LAST, total_return_value DESC, country, stock_code
