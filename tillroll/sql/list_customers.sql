SELECT customer_id, country, total_orders, total_amount_spent, customer_segment, days_since_last_purchase
FROM customers
ORDER BY total_amount_spent DESC, customer_id
LIMIT 10
