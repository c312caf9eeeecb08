-- What the intake makes of each of the form service's responses.
SELECT form_id, response_id,
       CASE WHEN NOT is_valid THEN 400 WHEN status IS NULL THEN 404 WHEN len(answers) = 0 THEN 400
            WHEN status <> 'active' THEN 403 ELSE 200 END AS status_code,
       CASE WHEN status_code = 200 THEN target_table || '_raw' END AS raw_table,
       CASE WHEN status_code = 200 THEN len(answers)::INT END AS answer_count
FROM source_answers
LEFT JOIN forms USING (form_id)
