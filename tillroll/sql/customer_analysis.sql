, kept AS (
  SELECT *, CAST(date_diff('day', CAST(first_purchase_date AS DATE), CAST(last_purchase_date AS DATE)) AS INTEGER) AS lifetime,
    CAST(total_amount_spent * 100 AS HUGEINT) AS sc
  FROM customers WHERE total_orders > 0
)
SELECT customer_id, country, customer_segment, total_orders, total_items_purchased, total_amount_spent,
  average_order_value, first_purchase_date, last_purchase_date, days_since_last_purchase,
  lifetime AS customer_lifetime_days,
  CAST(CASE WHEN (total_orders) <> 0 THEN CAST((CASE WHEN (sc) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (total_orders) < 0 THEN -1 ELSE 1 END) * ((2 * abs(sc) + abs(total_orders)) // (2 * abs(total_orders))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS calculated_aov,
  CAST(CASE WHEN (lifetime) <> 0 THEN CAST((CASE WHEN (CAST(total_orders AS HUGEINT) * 3000) < 0 THEN -1 ELSE 1 END) * (CASE WHEN (lifetime) < 0 THEN -1 ELSE 1 END) * ((2 * abs(CAST(total_orders AS HUGEINT) * 3000) + abs(lifetime)) // (2 * abs(lifetime))) AS DECIMAL(30,0)) * 0.01 END AS DECIMAL(10,2)) AS orders_per_month,
  CAST(ntile(5) OVER (ORDER BY days_since_last_purchase, customer_id) AS INTEGER) AS recency_score,
  CAST(ntile(5) OVER (ORDER BY total_orders, customer_id) AS INTEGER) AS frequency_score,
  CAST(ntile(5) OVER (ORDER BY total_amount_spent, customer_id) AS INTEGER) AS monetary_score
FROM kept
ORDER BY total_amount_spent DESC, customer_id
