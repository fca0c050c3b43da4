, buyers AS (
  SELECT customer_id, date_trunc('month', min(invoice_date)) AS cohort FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
),
sizes AS (SELECT cohort, count(*) AS n FROM buyers GROUP BY cohort)
SELECT CAST(cohort AS TIMESTAMP) AS cohort_month,
  CAST(date_diff('month', cohort, date_trunc('month', invoice_date)) AS INTEGER) AS months_since,
  any_value(n) AS cohort_size,
  count(DISTINCT customer_id) AS active_customers,
  CAST(CAST((20000 * count(DISTINCT customer_id) + any_value(n)) // (2 * any_value(n)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(5,2)) AS retention_pct,
  CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM sales JOIN buyers USING (customer_id) JOIN sizes USING (cohort)
GROUP BY 1, 2
