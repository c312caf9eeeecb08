SELECT operation_id, (rank() OVER (PARTITION BY operation_id ORDER BY logged_at))::INT AS step_no,
       logged_at, item_type, item_name, success, result_code, duration_ms, message
FROM (
    SELECT *, 'request' AS item_type, function_name AS item_name FROM executions
    UNION ALL BY NAME
    SELECT *, dependency_name AS item_name FROM log_records
    WHERE item_type IN ('dependency', 'exception')
)
WHERE operation_id IN (SELECT operation_id FROM app_requests WHERE NOT success)
