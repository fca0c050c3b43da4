SELECT file_name, error_type, CAST(count(*) AS BIGINT) AS rejected_lines, CAST(min(line_no) AS BIGINT) AS first_line_no
FROM classified
WHERE error_type IS NOT NULL
GROUP BY file_name, error_type
ORDER BY rejected_lines DESC, file_name, error_type
