SELECT logged_at, function_name, result_code, duration_ms, operation_id
FROM executions
WHERE NOT success AND logged_at > TIMESTAMP '2026-03-25'
