-- The edit requests that take effect.
SELECT e.*
FROM (
    SELECT request_id, received_at::DATE AS day, form_id,
           [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END FOR v IN json_extract(
               doc, ['$.action', '$.question_id', '$.field_name', '$.deid_method', '$.field_type']
           )] AS texts,
           texts[1] AS action, texts[2] AS question_id,
           {field_name: texts[3], contains_phi: coalesce((doc -> 'contains_phi') = 'true', false),
            deid_method: texts[4], field_type: texts[5]} AS settings
    FROM requests
    SEMI JOIN form_registry USING (form_id)
    WHERE request_kind = 'edit'
) e
LEFT JOIN rules r USING (form_id, question_id)
WHERE action = 'deprecate' OR (action = 'upsert' AND question_id <> '' AND settings.field_name <> '')
QUALIFY r.field_name IS NOT NULL
     OR bool_or(action = 'upsert') OVER (PARTITION BY form_id, question_id ORDER BY request_id)
