SELECT file_name, CAST(line_no AS BIGINT) AS line_no,
  CAST(row_number() OVER (ORDER BY file_name, line_no) AS BIGINT) AS position
FROM first_lines
