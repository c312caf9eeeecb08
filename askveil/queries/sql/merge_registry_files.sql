SELECT form_id,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN entry_no IS NULL THEN 'inserted' ELSE 'updated' END
           AS merge_action,
       file_id, coalesce(u.form_name, f.form_name) AS form_name,
       coalesce(u.target_table, f.target_table) AS target_table,
       coalesce(u.status, f.status) AS status,
       coalesce(u.field_count, len(f.elements))::INT AS field_count
FROM forms f
FULL JOIN (
    SELECT * FROM imported_entries QUALIFY file_id = max(file_id) OVER (PARTITION BY form_id)
) u USING (form_id)
