-- The rules of the PHI forms after the edits and the renames, with their guided methods.
SELECT form_id, question_id, coalesce(nullif(d.new_value, ''), e.field_name) AS field_name,
       e.field_type, granularity, replacement,
       CASE WHEN e.deid_method IN ('hash', 'redact', 'generalize', 'encrypt', 'mask', 'remove')
                THEN e.deid_method
            WHEN NOT coalesce(
                e.contains_phi OR sensitivity IN ('direct_identifier', 'quasi_identifier'), false)
                THEN 'none'
            WHEN e.deid_method <> '' OR sensitivity = 'non_sensitive' THEN 'redact'
            WHEN sensitivity = 'quasi_identifier' THEN if(need_aggregates, 'generalize', 'redact')
            WHEN link_records THEN 'hash'
            WHEN need_original THEN 'encrypt'
            ELSE 'redact'
       END AS method
FROM edited_rules e
JOIN forms USING (form_id)
LEFT JOIN rules USING (form_id, question_id)
LEFT JOIN (SELECT * FROM open_drift WHERE change_type = 'renamed') d USING (form_id, question_id)
WINDOW same_form AS (PARTITION BY form_id)
QUALIFY if(sum(edits_applied) OVER same_form > 0, bool_or(e.contains_phi) OVER same_form, is_phi_form)
