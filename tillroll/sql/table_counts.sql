SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM tx) AS staging_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM tx) AS total_transactions,
  (SELECT CAST(count(*) AS BIGINT) FROM products) AS total_products,
  (SELECT CAST(count(*) AS BIGINT) FROM customers) AS total_customers,
  (SELECT CAST(count(*) AS BIGINT) FROM countries) AS total_countries,
  TIMESTAMP '2024-12-09 00:00:00' AS last_updated
