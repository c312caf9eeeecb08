SELECT form_id, response_id, row_id, department, coalesce(pos, 0) AS pos, field_name, method,
       protected_value
FROM (
    SELECT form_id, response_id, row_id, coalesce(submitted, ingested) AS dated, pos, field_name,
           method, protected_value
    FROM raw_rows
    SEMI JOIN snapshot_and_restore USING (row_id)
    LEFT JOIN (SELECT p.* FROM protect_by_sensitivity p SEMI JOIN curated_fields USING (row_id))
        USING (row_id)
    UNION ALL
    SELECT form_id, response_id, NULL, submitted_at, pos, field_name, method, shared_value
    FROM source_answers
    SEMI JOIN (SELECT * FROM source_outcomes WHERE status_code = 200) USING (form_id, response_id)
    ANTI JOIN snapshot_and_restore USING (form_id, response_id)
    LEFT JOIN (
        SELECT *
        FROM (SELECT form_id, response_id, generate_subscripts(answers, 1)::INT AS pos,
                     unnest(question_ids) AS question_id, unnest(answers) AS value
              FROM source_answers)
        JOIN guided_values USING (form_id, question_id, value)
        JOIN forms USING (form_id)
        WHERE method <> 'remove' AND is_phi_form
    ) USING (form_id, response_id)
)
ANTI JOIN erased_forms USING (form_id)
LEFT JOIN forms USING (form_id)
WHERE dated IS NULL OR dated >= TIMESTAMP '2019-04-01'
