SELECT logged_at, operation_id, severity_level, form_id, message
FROM log_records
WHERE item_type = 'trace' AND logged_at > TIMESTAMP '2026-03-25'
  AND (message ILIKE '%unmapped question%' OR message ILIKE '%schema mismatch%')
