SELECT logged_at, form_id, message
FROM log_records
WHERE item_type = 'trace' AND logged_at > TIMESTAMP '2026-03-25'
  AND message ILIKE '%schema change detected%'
