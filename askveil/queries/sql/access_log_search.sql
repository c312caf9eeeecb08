SELECT logged_at, message,
       coalesce(array_to_string([
           k || '=' || coalesce(custom_dimensions[k], '') FOR k IN list_sort(map_keys(custom_dimensions))
       ], ';'), '') AS dimensions
FROM log_records
WHERE item_type = 'trace' AND severity_level >= 2 AND logged_at > TIMESTAMP '2026-03-02'
  AND message ILIKE '%RBAC violation%'
