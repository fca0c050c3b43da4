SELECT country, total_customers, total_orders, total_revenue
FROM countries
ORDER BY total_revenue DESC, country
LIMIT 10
