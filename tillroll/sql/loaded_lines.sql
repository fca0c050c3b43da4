WITH first_lines AS (
  SELECT DISTINCT ON (file_name, line_no) *
  FROM invoice_lines
  ORDER BY file_name, line_no, landed_at
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(invoice_date AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(18,6)) END AS p6,
    CASE WHEN regexp_full_match(customer_id, '[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_replace(customer_id, '\.0$', '') AS BIGINT) END AS cust
  FROM first_lines
),
priced AS (
  SELECT *,
    TRY_CAST(round(p6, 2) AS DECIMAL(10,2)) AS up,
    TRY_CAST(round(CAST(q AS DECIMAL(20,0)) * p6, 2) AS DECIMAL(12,2)) AS amt
  FROM parsed
),
classified AS (
  SELECT *,
    CASE
      WHEN invoice_no IS NULL OR invoice_no = '' THEN 'MISSING_INVOICE'
      WHEN stock_code IS NULL OR stock_code = '' THEN 'MISSING_STOCK_CODE'
      WHEN length(invoice_no) > 50 THEN 'INVOICE_TOO_LONG'
      WHEN length(stock_code) > 50 THEN 'STOCK_CODE_TOO_LONG'
      WHEN ts IS NULL THEN 'BAD_DATE'
      WHEN q IS NULL THEN 'BAD_QUANTITY'
      WHEN q = 0 THEN 'ZERO_QUANTITY'
      WHEN up IS NULL OR amt IS NULL THEN 'BAD_PRICE'
      WHEN country IS NULL OR country = '' THEN 'MISSING_COUNTRY'
      WHEN length(country) > 100 THEN 'COUNTRY_TOO_LONG'
      WHEN length(description) > 500 THEN 'DESCRIPTION_TOO_LONG'
    END AS error_type
  FROM priced
),
tx AS (
  SELECT
    invoice_no || '_' || stock_code || '_' || CAST(line_no AS VARCHAR) || '_' || file_name AS transaction_id,
    file_name, CAST(line_no AS BIGINT) AS line_no, invoice_no, stock_code, cust AS customer_id, description,
    q AS quantity, up AS unit_price, amt AS total_amount, ts AS invoice_date,
    CAST(year(ts) AS INTEGER) AS invoice_year, CAST(month(ts) AS INTEGER) AS invoice_month,
    CAST(dayofweek(ts) AS INTEGER) AS invoice_day_of_week, country,
    CASE WHEN q > 0 THEN 'SALE' ELSE 'RETURN' END AS transaction_type,
    cust IS NULL AS is_guest_purchase
  FROM classified
  WHERE error_type IS NULL
),
sales AS (SELECT * FROM tx WHERE quantity > 0),
products_raw AS (
  SELECT stock_code,
    max(description) AS description,
    coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS qty,
    coalesce(sum(total_amount) FILTER (WHERE quantity > 0), 0) AS rev,
    CAST(sum(unit_price) FILTER (WHERE quantity > 0) * 100 AS HUGEINT) AS price_cents,
    count(*) FILTER (WHERE quantity > 0) AS sale_lines,
    min(unit_price) FILTER (WHERE quantity > 0) AS min_unit_price,
    max(unit_price) FILTER (WHERE quantity > 0) AS max_unit_price,
    min(invoice_date) FILTER (WHERE quantity > 0) AS first_sale_date,
    max(invoice_date) FILTER (WHERE quantity > 0) AS last_sale_date,
    count(DISTINCT customer_id) FILTER (WHERE quantity > 0) AS unique_customers
  FROM tx GROUP BY stock_code
),
products AS (
  SELECT stock_code, description,
    CAST(qty AS BIGINT) AS total_quantity_sold,
    CAST(rev AS DECIMAL(15,2)) AS total_revenue,
    CAST(CASE WHEN sale_lines > 0 THEN
      CAST((CASE WHEN price_cents < 0 THEN -1 ELSE 1 END) * ((2 * abs(price_cents) + sale_lines) // (2 * sale_lines)) AS DECIMAL(30,0)) * 0.01
    END AS DECIMAL(10,2)) AS average_unit_price,
    CAST(min_unit_price AS DECIMAL(10,2)) AS min_unit_price,
    CAST(max_unit_price AS DECIMAL(10,2)) AS max_unit_price,
    first_sale_date, last_sale_date,
    CAST(unique_customers AS BIGINT) AS unique_customers,
    CAST(NULL AS VARCHAR) AS product_category
  FROM products_raw
),
customers_raw AS (
  SELECT customer_id, max(country) AS country,
    min(invoice_date) AS first_purchase_date, max(invoice_date) AS last_purchase_date,
    count(DISTINCT invoice_no) AS total_orders, sum(quantity) AS items,
    sum(total_amount) AS spend, CAST(sum(total_amount) * 100 AS HUGEINT) AS spend_cents, count(*) AS lines
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
),
customers AS (
  SELECT customer_id, country, first_purchase_date, last_purchase_date,
    CAST(total_orders AS BIGINT) AS total_orders,
    CAST(items AS BIGINT) AS total_items_purchased,
    CAST(spend AS DECIMAL(15,2)) AS total_amount_spent,
    CAST(CAST((CASE WHEN spend_cents < 0 THEN -1 ELSE 1 END) * ((2 * abs(spend_cents) + lines) // (2 * lines)) AS DECIMAL(30,0)) * 0.01
      AS DECIMAL(10,2)) AS average_order_value,
    CASE WHEN spend >= 10000 THEN 'VIP' WHEN spend >= 5000 THEN 'HIGH_VALUE' WHEN spend >= 1000 THEN 'MEDIUM_VALUE'
         WHEN spend > 0 THEN 'LOW_VALUE' ELSE 'NEW' END AS customer_segment,
    CAST(date_diff('day', CAST(last_purchase_date AS DATE), DATE '2024-12-09') AS INTEGER) AS days_since_last_purchase
  FROM customers_raw
),
countries AS (
  SELECT country, CAST(NULL AS VARCHAR) AS country_code, CAST(NULL AS VARCHAR) AS region,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
    CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
    CAST(coalesce(sum(total_amount) FILTER (WHERE quantity > 0), 0) AS DECIMAL(15,2)) AS total_revenue,
    min(invoice_date) AS first_order_date, max(invoice_date) AS last_order_date
  FROM tx GROUP BY country
)
