SELECT customer_segment, CAST(count(*) AS BIGINT) AS customer_count,
  CAST(sum(total_amount_spent) AS DOUBLE) / count(*) AS avg_spent,
  CAST(sum(total_amount_spent) AS DECIMAL(18,2)) AS total_spent
FROM customers
GROUP BY customer_segment
ORDER BY total_spent DESC, customer_segment
