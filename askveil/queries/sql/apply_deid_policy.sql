SELECT row_id, pos, coalesce(field_name, stored_name) AS field_name, method,
       value AS original_value, protected_value
FROM stored_fields
