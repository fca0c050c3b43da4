, r AS (
  SELECT country, stock_code, count(*) AS n, sum(abs(quantity)) AS qty, sum(abs(total_amount)) AS val,
    count(DISTINCT customer_id) AS c, min(invoice_date) AS f, max(invoice_date) AS l
  FROM tx WHERE quantity < 0 GROUP BY country, stock_code
)
SELECT r.country, r.stock_code, p.description, CAST(n AS BIGINT) AS return_transactions,
  CAST(qty AS BIGINT) AS total_returned_quantity, CAST(val AS DECIMAL(18,2)) AS total_return_value,
  CAST(val AS DOUBLE) / n AS avg_return_value, CAST(c AS BIGINT) AS customers_with_returns,
  CAST(f AS DATE) AS first_return_date, CAST(l AS DATE) AS last_return_date
FROM r JOIN products p ON r.stock_code = p.stock_code
ORDER BY total_return_value DESC, country, stock_code
