, batches AS (
  SELECT file_name, (line_no - 1) // 10000 + 1 AS batch_number,
    count(*) AS processed, count(*) FILTER (WHERE error_type IS NOT NULL) AS rejected,
    count(*) FILTER (WHERE error_type IS NULL) AS inserted
  FROM classified GROUP BY 1, 2
)
SELECT file_name, CAST(batch_number AS BIGINT) AS batch_number, CAST((batch_number - 1) * 10000 + 1 AS BIGINT) AS start_row,
  CAST(batch_number * 10000 AS BIGINT) AS end_row, 'COMPLETED' AS status, CAST(processed AS BIGINT) AS rows_processed,
  CAST(rejected AS BIGINT) AS rows_rejected, CAST(inserted AS BIGINT) AS rows_inserted
FROM batches
