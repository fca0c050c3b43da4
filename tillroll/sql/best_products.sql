, kept AS (
  SELECT *, CAST(total_revenue * 100 AS HUGEINT) AS rc FROM products WHERE total_revenue > 0
)
SELECT stock_code, description, total_quantity_sold, total_revenue, average_unit_price, unique_customers,
  CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank,
  CAST(rank() OVER (ORDER BY total_quantity_sold DESC) AS INTEGER) AS quantity_rank,
  CAST(rank() OVER (ORDER BY unique_customers DESC) AS INTEGER) AS customer_rank,
  CAST(CASE WHEN (unique_customers) <> 0 THEN CAST((CASE WHEN (rc) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (unique_customers) < 0 THEN -1 ELSE 1 END) * ((2 * abs(rc) + abs(unique_customers)) // (2 * abs(unique_customers))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS revenue_per_customer,
  CAST(CASE WHEN (unique_customers) <> 0 THEN CAST((CASE WHEN (CAST(total_quantity_sold AS HUGEINT) * 100) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (unique_customers) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(total_quantity_sold AS HUGEINT) * 100) + abs(unique_customers)) // (2 * abs(unique_customers))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS items_per_customer,
  first_sale_date, last_sale_date,
  CAST(date_diff('day', CAST(first_sale_date AS DATE), CAST(last_sale_date AS DATE)) AS INTEGER) AS days_on_sale
FROM kept
ORDER BY total_revenue DESC, stock_code
LIMIT 5
