SELECT request_id, r.form_id,
       CASE WHEN r.form_id IS NULL THEN 'invalid' WHEN f.form_id IS NULL THEN 'not_found'
            ELSE 'removed' END AS outcome,
       (SELECT count(*) FROM form_registry e WHERE e.form_id = f.form_id) AS entries_removed,
       (SELECT count(*) FROM deployed_flows WHERE display_name = 'Intake - ' || f.form_name)
           AS flows_to_delete,
       f.target_table || '_raw' AS raw_table, f.target_table || '_curated' AS curated_table,
       (SELECT count(*) FROM raw_responses s WHERE s.form_id = f.form_id) AS stored_rows
FROM (
    SELECT *, request_id = min(request_id) OVER (PARTITION BY form_id) AS is_first
    FROM requests
    WHERE request_kind = 'remove'
) r
LEFT JOIN forms f ON f.form_id = CASE WHEN is_first THEN r.form_id END
