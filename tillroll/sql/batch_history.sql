WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id),
st AS (
  SELECT DISTINCT ON (execution_id) execution_id, execution_type,
    CASE WHEN json_valid(execution_context) THEN json_extract_string(execution_context, '$.file_name') END AS file_name,
    CASE WHEN json_valid(execution_context) THEN TRY_CAST(json_extract(execution_context, '$.batch_number') AS BIGINT) END AS batch_number,
    executed_by, event_time AS start_time, rows_processed AS planned
  FROM ev WHERE event_type = 'START'
  ORDER BY execution_id, event_time, event_id
),
en AS (
  SELECT DISTINCT ON (execution_id) execution_id, status, event_time AS end_time, rows_processed, rows_inserted, error_message
  FROM ev WHERE event_type = 'END'
  ORDER BY execution_id, event_time DESC, event_id DESC
),
runs AS (
  SELECT coalesce(st.execution_id, en.execution_id) AS execution_id, st.execution_type, st.file_name, st.batch_number,
    st.executed_by, coalesce(en.status, 'RUNNING') AS status, st.start_time, en.end_time,
    CASE WHEN en.execution_id IS NOT NULL THEN en.rows_processed ELSE st.planned END AS rows_processed,
    en.rows_inserted, en.error_message
  FROM st FULL OUTER JOIN en ON st.execution_id = en.execution_id
)
SELECT execution_id, execution_type, status, start_time, end_time,
  CAST(rows_processed AS BIGINT) AS rows_processed, CAST(rows_inserted AS BIGINT) AS rows_inserted, error_message
FROM runs
ORDER BY start_time DESC NULLS LAST, execution_id DESC
LIMIT 10
