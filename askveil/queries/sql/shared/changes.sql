-- The differences between each snapshot of a registered form and that form's rules.
SELECT snapshot_id, question_id, form_id,
       CASE WHEN field_name IS NULL THEN 'added' WHEN title IS NULL THEN 'removed' ELSE 'renamed' END
           AS change_type,
       field_name, field_name AS old_value, title AS new_value,
       coalesce(title = question_text, false) AS wording_known, coalesce(rule_pos, live_pos) AS place
FROM (SELECT * FROM live_questions SEMI JOIN form_registry USING (form_id))
FULL JOIN (SELECT * FROM fetched_forms JOIN rules USING (form_id) WHERE is_readable)
    USING (snapshot_id, form_id, question_id)
WHERE title IS DISTINCT FROM field_name
UNION ALL
SELECT snapshot_id, '*', form_id, 'removed', form_name, 'entire form deleted', NULL, false, 0
FROM fetched_forms
JOIN forms USING (form_id)
WHERE fetch_status = 404
