SELECT row_id, pos, g.field_name, g.method, shared_value AS protected_value
FROM classified_fields
JOIN guided_values g USING (form_id, question_id, value)
WHERE g.method <> 'remove'
