WITH g AS (SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS BIGINT) END AS q,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]{1,6})?') THEN TRY_CAST(unit_price AS DECIMAL(18,6)) END AS pr
  FROM g
)
SELECT 'invoice_lines' AS source_name, TIMESTAMP '2024-12-09 00:00:00' AS profiled_at,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(11 AS INTEGER) AS column_count,
  CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows,
  CAST(coalesce(sum(n) FILTER (WHERE file_name IS NULL AND line_no IS NULL AND landed_at IS NULL AND invoice_no IS NULL
    AND stock_code IS NULL AND description IS NULL AND quantity IS NULL AND invoice_date IS NULL AND unit_price IS NULL
    AND customer_id IS NULL AND country IS NULL), 0) AS BIGINT) AS rows_with_all_null,
  CAST(coalesce(sum(n) FILTER (WHERE file_name IS NULL OR line_no IS NULL OR landed_at IS NULL OR invoice_no IS NULL
    OR stock_code IS NULL OR description IS NULL OR quantity IS NULL OR invoice_date IS NULL OR unit_price IS NULL
    OR customer_id IS NULL OR country IS NULL), 0) AS BIGINT) AS rows_with_any_null,
  CAST(coalesce(sum(n) FILTER (WHERE q < 0), 0) AS BIGINT) AS negative_quantity,
  CAST(coalesce(sum(n) FILTER (WHERE q = 0), 0) AS BIGINT) AS zero_quantity,
  CAST(coalesce(sum(n) FILTER (WHERE pr < 0), 0) AS BIGINT) AS negative_price,
  CAST(coalesce(sum(n) FILTER (WHERE pr = 0), 0) AS BIGINT) AS zero_price
FROM p
