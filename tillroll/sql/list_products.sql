SELECT stock_code, description, total_quantity_sold, total_revenue, average_unit_price, unique_customers
FROM products
ORDER BY total_revenue DESC, stock_code
LIMIT 10
